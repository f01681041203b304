-- The value of a column named spelled, if that is a finite decimal number.
SELECT TRY_CAST(spelled AS DOUBLE)
WHERE regexp_full_match(spelled, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
  AND isfinite(TRY_CAST(spelled AS DOUBLE))
