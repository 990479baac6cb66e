-- uses: daily_returns
SELECT *, stddev_samp(log_return) OVER twenty AS volatility, min(day) OVER twenty AS first_day
FROM daily_returns WINDOW twenty AS (PARTITION BY pair ORDER BY day ROWS 19 PRECEDING)
QUALIFY count(*) OVER twenty = 20
