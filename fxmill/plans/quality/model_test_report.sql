-- uses: rate_fact
-- The fact has the staging model's rows, so the tests that they share have the same counts.
WITH shared(column_name, rule, failures) AS (
  SELECT 'quote_id', 'unique', count(*)
  FROM (SELECT 1 FROM rate_fact WHERE quote_id IS NOT NULL GROUP BY quote_id HAVING count(*) > 1)
  UNION ALL SELECT 'quote_id', 'not_null', count(*) - count(quote_id) FROM rate_fact
  UNION ALL SELECT 'currency_code', 'not_null', count(*) - count(currency_code) FROM rate_fact
  UNION ALL SELECT 'bid', 'not_null', count(*) - count(bid) FROM rate_fact
  UNION ALL SELECT 'quoted_at', 'not_null', count(*) - count(quoted_at) FROM rate_fact
)
SELECT *, failures = 0 AS passed
FROM (
  SELECT 'staging' AS model, * FROM shared
  UNION ALL SELECT 'fact', * FROM shared
  UNION ALL SELECT 'fact', 'bid_ma7', 'not_null', count(*) - count(bid_ma7) FROM rate_fact
  UNION ALL SELECT 'fact', 'currency_code', 'accepted_values', count(DISTINCT currency_code)
    FROM rate_fact WHERE currency_code NOT IN ('USD', 'EUR', 'BTC')
)
