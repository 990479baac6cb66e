-- uses: deduplicated_fact
SELECT quote_id, currency_code, quoted_at, bid, prev_bid, bid_pct_change, bid_ma7 FROM deduplicated_fact
