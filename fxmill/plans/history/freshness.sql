-- uses: typed_quotes
WITH quoted AS (
  SELECT code || '-' || codein AS pair, max(quoted_at) AS last_quoted_at, max(inserted_at) AS last_inserted_at
  FROM typed_quotes WHERE quote_id IS NOT NULL AND codein IS NOT NULL GROUP BY ALL
), aged AS (
  SELECT pair, coalesce(is_listed, false) AS listed, last_quoted_at, last_inserted_at,
    ((SELECT max(inserted_at)::DATE FROM raw_quotes) - last_quoted_at::DATE)::INTEGER AS age_days
  FROM (SELECT DISTINCT pair, true AS is_listed FROM currency_pairs) FULL JOIN quoted USING (pair)
)
SELECT *, CASE WHEN age_days IS NULL THEN 'never' WHEN age_days > 4 THEN 'stale' ELSE 'fresh' END AS status FROM aged
