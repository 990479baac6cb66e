-- uses: typed_quotes, ledger_reconciliation
WITH short_loads AS (
  SELECT source_file, loaded_at AS inserted_at FROM ledger_reconciliation WHERE distinct_positions < ledger_rows
), quotes AS (
  FROM typed_quotes ANTI JOIN short_loads USING (source_file, inserted_at) WHERE quote_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code, epoch ORDER BY inserted_at DESC, source_file DESC, source_pos DESC) = 1
)
SELECT quote_id, code AS currency_code, quoted_at, bid, lag(bid) OVER series AS prev_bid,
  step_change(bid, prev_bid) AS bid_pct_change, avg(bid) OVER (series ROWS 6 PRECEDING) AS bid_ma7
FROM quotes WINDOW series AS (PARTITION BY code ORDER BY quoted_at)
