-- uses: typed_quotes
WITH days AS (
  SELECT DISTINCT code, codein, quoted_at::DATE AS day
  FROM typed_quotes WHERE quote_id IS NOT NULL AND codein IS NOT NULL AND bid > 0
), gaps AS (
  SELECT code, codein, lag(day) OVER (PARTITION BY code, codein ORDER BY day) + 1 AS gap_start, day - 1 AS gap_end
  FROM days
)
SELECT *, (gap_end - gap_start + 1)::INTEGER AS missing_days,
  len(list_filter(generate_series(gap_start, gap_end, INTERVAL 1 DAY), lambda day: isodow(day) <= 5))::INTEGER
    AS missing_weekdays
FROM gaps WHERE missing_weekdays > 0
