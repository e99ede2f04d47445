-- An expression: the column "text" as a finite double, otherwise null.
CASE WHEN isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST((${numeric_text}) AS DOUBLE) END
