-- uses: typed_quotes
WITH models(model, names) AS (
  VALUES
    ('staging', ['quote_id', 'currency_code', 'high', 'low', 'bid_change', 'source_pct_change',
      'bid', 'ask', 'quoted_at']),
    ('fact', ['quote_id', 'currency_code', 'bid', 'prev_bid', 'bid_pct_change', 'bid_ma7',
      'ask', 'high', 'low', 'quoted_at'])
)
SELECT *,
  CASE
    WHEN column_name IN ('quote_id', 'currency_code') THEN 'string'
    WHEN column_name = 'quoted_at' THEN 'timestamp_ntz'
    ELSE 'double'
  END AS data_type,
  (SELECT count(*) FROM typed_quotes) AS row_count, (SELECT max(quoted_at) FROM typed_quotes) AS newest_quote
FROM (SELECT model, unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS position FROM models)
