"""Column expressions: calendar keys, exact money arithmetic and lenient parsing."""
