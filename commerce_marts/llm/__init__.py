"""Text corpus preparation for language model training: filter, deduplicate, score, mix and pack.

Nothing else in the library imports this package. Its operators take DataFrames, read only the
columns they document, and store intermediate tables under ``spark.checkpoint.dir``.
"""
