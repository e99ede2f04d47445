-- An expression: the column "text" if it is a decimal number, otherwise null.
CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN text END
