-- uses: typed_quotes
WITH used AS (
  SELECT *, date_trunc('month', quoted_at)::DATE AS month,
    inserted_at < month + INTERVAL 1 MONTH + INTERVAL 1 DAY AS is_known
  FROM typed_quotes WHERE quote_id IS NOT NULL AND codein IS NOT NULL AND bid > 0
), closings AS (
  SELECT code, codein, month,
    max(quoted_at) FILTER (is_known) AS known_quoted_at,
    last(bid ORDER BY epoch, inserted_at, source_file, source_pos) FILTER (is_known) AS known_bid,
    max(quoted_at) AS current_quoted_at,
    last(bid ORDER BY epoch, inserted_at, source_file, source_pos) AS current_bid
  FROM used GROUP BY ALL
)
SELECT *,
  CASE
    WHEN known_quoted_at IS NULL THEN 'unknown'
    WHEN known_quoted_at <> current_quoted_at THEN 'late_quote'
    WHEN known_bid <> current_bid THEN 'corrected'
    ELSE 'same'
  END AS status
FROM closings
