-- uses: typed_quotes, ledger_reconciliation
WITH sound_loads AS (
  SELECT source_file, loaded_at AS inserted_at FROM ledger_reconciliation WHERE distinct_positions >= ledger_rows
), deliveries AS (
  SELECT 'old' AS side, * FROM typed_quotes
  UNION ALL
  SELECT 'new', * FROM typed_quotes SEMI JOIN sound_loads USING (source_file, inserted_at)
), quotes AS (
  SELECT * FROM deliveries WHERE quote_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY side, quote_id ORDER BY inserted_at DESC, source_file DESC, source_pos DESC) = 1
), facts AS (
  SELECT side, code, quoted_at, bid, list(bid) OVER frame AS bids, avg(bid) OVER frame AS bid_ma7
  FROM quotes WINDOW frame AS (PARTITION BY side, code ORDER BY epoch ROWS 6 PRECEDING)
)
SELECT code AS currency_code, quoted_at, CASE WHEN n.bids IS NULL THEN 'delete' ELSE 'update' END AS action,
  o.bid AS old_bid, n.bid, n.bid_ma7
FROM (FROM facts WHERE side = 'old') o LEFT JOIN (FROM facts WHERE side = 'new') n USING (code, quoted_at)
WHERE o.bids IS DISTINCT FROM n.bids
