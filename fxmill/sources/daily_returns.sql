-- uses: daily_closes
SELECT pair, day, ln(close / lag(close) OVER (PARTITION BY pair ORDER BY day)) AS log_return FROM daily_closes
QUALIFY log_return IS NOT NULL
