-- An expression: "turnover" in ticks over "traded" volume, in integers, halves away from zero.
TRY_CAST(
    (
        sign(turnover) * sign(traded)
        * ((2 * abs(turnover) + abs(traded)) // nullif(2 * abs(traded), 0))
    )::DECIMAL(33, 0) * 0.0001 AS DECIMAL(18, 4)
)
