-- uses: typed_quotes
-- The whole fact after each quarter's loads, with every quote compared to itself one version earlier.
WITH loaded AS (
  SELECT *, dense_rank() OVER (ORDER BY date_trunc('quarter', inserted_at)) AS loaded_in FROM typed_quotes
), known AS (
  FROM (SELECT DISTINCT loaded_in AS version FROM loaded) JOIN loaded ON loaded_in <= version
  WHERE quote_id IS NOT NULL
  QUALIFY 1 = row_number() OVER (
    PARTITION BY version, code, epoch ORDER BY inserted_at DESC, source_file DESC, source_pos DESC
  )
), facts AS (
  SELECT *, lag(bid) OVER series AS prev_bid, avg(bid) OVER (series ROWS 6 PRECEDING) AS bid_ma7,
    list(bid) OVER (series ROWS 6 PRECEDING) AS bids, [ask, high, low] AS other_prices
  FROM known WINDOW series AS (PARTITION BY version, code ORDER BY epoch)
)
SELECT version, quote_id, code AS currency_code, bid, prev_bid, step_change(bid, prev_bid) AS bid_pct_change, bid_ma7,
  ask, high, low, quoted_at, lag(bid) OVER runs AS old_bid,
  CASE
    WHEN lag(version) OVER runs IS NULL THEN 'insert'
    WHEN lag(bids) OVER runs IS DISTINCT FROM bids THEN 'update'
    WHEN lag(other_prices) OVER runs IS DISTINCT FROM other_prices THEN 'reprice'
  END AS action
FROM facts WINDOW runs AS (PARTITION BY code, epoch ORDER BY version)
QUALIFY action IS NOT NULL
