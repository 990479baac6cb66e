-- uses: priced_quotes
WITH troughs AS (
  SELECT code, codein, quoted_at AS trough_at, bid AS trough_bid, peak_bid
  FROM (SELECT *, max(bid) OVER (PARTITION BY code, codein ORDER BY quoted_at) AS peak_bid FROM priced_quotes)
  QUALIFY row_number() OVER (PARTITION BY code, codein ORDER BY bid / peak_bid, quoted_at) = 1
)
SELECT code, codein, min(quoted_at) FILTER (bid = peak_bid) AS peak_at, peak_bid, trough_at, trough_bid,
  (peak_bid - trough_bid) / peak_bid * 100 AS drawdown_pct,
  min(quoted_at) FILTER (quoted_at > trough_at AND bid >= peak_bid) AS recovered_at
FROM troughs JOIN priced_quotes USING (code, codein)
GROUP BY code, codein, peak_bid, trough_at, trough_bid
