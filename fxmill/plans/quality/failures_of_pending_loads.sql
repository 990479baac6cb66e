-- uses: typed_quotes, model_test_report
-- Both models are built whole, once from the loads before May 2024 and once from all.
WITH staged AS (
  SELECT false AS is_pending, * FROM typed_quotes WHERE inserted_at < DATE '2024-05-01'
  UNION ALL SELECT true, * FROM typed_quotes
), latest AS (
  FROM staged WHERE quote_id IS NOT NULL
  QUALIFY 1 = row_number() OVER (
    PARTITION BY is_pending, code, epoch ORDER BY inserted_at DESC, source_file DESC, source_pos DESC
  )
), tested AS (
  SELECT *, date_trunc('month', quoted_at)::VARCHAR AS quote_month
  FROM (
    SELECT 'staging' AS model, *, NULL AS bid_ma7 FROM staged
    UNION ALL SELECT 'fact', *, avg(bid) OVER (PARTITION BY is_pending, code ORDER BY epoch ROWS 6 PRECEDING) FROM latest
  )
), failing(is_pending, model, column_name, rule, place) AS (
  SELECT is_pending, model, 'quote_id', 'unique', quote_month FROM tested
    WHERE quote_id IS NOT NULL GROUP BY is_pending, model, quote_month, quote_id HAVING count(*) > 1
  UNION ALL SELECT is_pending, model, 'quote_id', 'not_null', quote_month FROM tested WHERE quote_id IS NULL
  UNION ALL SELECT is_pending, model, 'currency_code', 'not_null', quote_month FROM tested WHERE code IS NULL
  UNION ALL SELECT is_pending, model, 'bid', 'not_null', quote_month FROM tested WHERE bid IS NULL
  UNION ALL SELECT is_pending, model, 'quoted_at', 'not_null', quote_month FROM tested WHERE quoted_at IS NULL
  UNION ALL SELECT is_pending, model, 'bid_ma7', 'not_null', quote_month FROM tested
    WHERE model = 'fact' AND bid_ma7 IS NULL
  UNION ALL SELECT DISTINCT is_pending, model, 'currency_code', 'accepted_values', code FROM tested
    WHERE model = 'fact' AND code NOT IN ('USD', 'EUR', 'BTC')
), places AS (
  SELECT model, column_name, rule, place, count_if(NOT is_pending) AS published, count_if(is_pending) AS pending
  FROM failing GROUP BY ALL
)
SELECT model, column_name, rule,
  coalesce(sum(published), 0)::BIGINT AS published_failures, coalesce(sum(pending), 0)::BIGINT AS pending_failures,
  coalesce(sum(greatest(pending - published, 0)), 0)::BIGINT AS new_failures
FROM model_test_report LEFT JOIN places USING (model, column_name, rule) GROUP BY ALL
