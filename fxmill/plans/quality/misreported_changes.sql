-- uses: priced_quotes
SELECT q.code, q.codein, q.quoted_at, q.bid, earlier.bid AS reference_bid,
  (q.quoted_at::DATE - earlier.quoted_at::DATE)::INTEGER AS reference_age_days,
  (q.bid - earlier.bid) / earlier.bid * 100 AS computed_pct, q.source_pct_change AS reported_pct
FROM priced_quotes q ASOF JOIN priced_quotes earlier
  ON q.code = earlier.code AND q.codein = earlier.codein AND q.quoted_at::DATE::TIMESTAMP > earlier.quoted_at
WHERE abs(computed_pct - reported_pct) > 1
