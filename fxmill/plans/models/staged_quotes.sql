-- uses: typed_quotes
SELECT quote_id, code AS currency_code, high, low, bid_change, source_pct_change, bid, ask, quoted_at FROM typed_quotes
