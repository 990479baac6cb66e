-- uses: typed_quotes
WITH per_load AS (
  SELECT * FROM typed_quotes WHERE quote_id IS NOT NULL AND codein IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY code, codein, epoch, inserted_at ORDER BY source_file DESC, source_pos DESC
  ) = 1
), marked AS (
  SELECT *, row_number() OVER loads = 1
    OR bid IS DISTINCT FROM lag(bid) OVER loads OR ask IS DISTINCT FROM lag(ask) OVER loads AS starts
  FROM per_load WINDOW loads AS (PARTITION BY code, codein, epoch ORDER BY inserted_at)
), versions AS (
  SELECT code, codein, quoted_at, version, bid, ask, min(inserted_at) AS valid_from, count(*) AS deliveries
  FROM (
    SELECT *, (sum(starts::INTEGER) OVER (PARTITION BY code, codein, epoch ORDER BY inserted_at))::INTEGER AS version
    FROM marked
  )
  GROUP BY ALL
)
SELECT code, codein, quoted_at, version, bid, ask, valid_from,
  lead(valid_from) OVER (PARTITION BY code, codein, quoted_at ORDER BY version) AS valid_to, deliveries
FROM versions
