-- uses: typed_quotes, latest_currency_quotes, deduplicated_fact
WITH old_quotes AS (
  SELECT * FROM typed_quotes WHERE quote_id IS NOT NULL AND inserted_at < TIMESTAMP '2024-05-01'
  QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY inserted_at DESC, source_file DESC, source_pos DESC) = 1
), old_frames AS (
  SELECT quote_id, list(bid) OVER (PARTITION BY code ORDER BY epoch ROWS 6 PRECEDING) AS old_bids FROM old_quotes
), new_frames AS (
  SELECT quote_id, list(bid) OVER (PARTITION BY code ORDER BY epoch ROWS 6 PRECEDING) AS new_bids
  FROM latest_currency_quotes
)
SELECT quote_id, currency_code, quoted_at, bid, prev_bid, bid_pct_change, bid_ma7,
  CASE WHEN old_bids IS NULL THEN 'insert' ELSE 'update' END AS action
FROM deduplicated_fact JOIN new_frames USING (quote_id) LEFT JOIN old_frames USING (quote_id)
WHERE old_bids IS DISTINCT FROM new_bids
