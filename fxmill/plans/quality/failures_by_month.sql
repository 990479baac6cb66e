-- uses: typed_quotes, deduplicated_fact
WITH tested AS (
  SELECT *, date_trunc('month', quoted_at)::DATE AS quote_month
  FROM (
    SELECT 'staging' AS model, quote_id, code AS currency_code, bid, NULL AS bid_ma7, quoted_at FROM typed_quotes
    UNION ALL SELECT 'fact', quote_id, currency_code, bid, bid_ma7, quoted_at FROM deduplicated_fact
  )
), failing(model, column_name, rule, quote_month) AS (
  SELECT model, 'quote_id', 'unique', quote_month FROM tested
    WHERE quote_id IS NOT NULL GROUP BY model, quote_month, quote_id HAVING count(*) > 1
  UNION ALL SELECT model, 'quote_id', 'not_null', quote_month FROM tested WHERE quote_id IS NULL
  UNION ALL SELECT model, 'currency_code', 'not_null', quote_month FROM tested WHERE currency_code IS NULL
  UNION ALL SELECT model, 'bid', 'not_null', quote_month FROM tested WHERE bid IS NULL
  UNION ALL SELECT model, 'quoted_at', 'not_null', quote_month FROM tested WHERE quoted_at IS NULL
  UNION ALL SELECT model, 'bid_ma7', 'not_null', quote_month FROM tested WHERE model = 'fact' AND bid_ma7 IS NULL
  UNION ALL SELECT model, 'currency_code', 'accepted_values', quote_month FROM tested
    WHERE model = 'fact' AND currency_code NOT IN ('USD', 'EUR', 'BTC') GROUP BY model, quote_month, currency_code
)
SELECT *, count(*) AS failures FROM failing GROUP BY ALL
