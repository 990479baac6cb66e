-- uses: priced_quotes, distinct_ticks
WITH offers AS (
  SELECT code || '-' || codein AS pair, 'extract' AS origin, NULL::BIGINT AS tick_id, quoted_at, bid FROM priced_quotes
  UNION ALL
  SELECT pair, 'feed', tick_id, quoted_at, bid FROM distinct_ticks
), days AS (
  SELECT pair, quoted_at::DATE AS day, origin, tick_id, quoted_at, bid FROM offers
  WHERE pair IN (SELECT pair FROM currency_pairs WHERE len(string_split(pair, '-')) = 2)
  QUALIFY row_number() OVER (PARTITION BY pair, quoted_at::DATE ORDER BY origin, quoted_at DESC, tick_id DESC) = 1
)
SELECT *, lag(bid) OVER series AS prev_bid, avg(bid) OVER (series ROWS 6 PRECEDING) AS bid_ma7
FROM days WINDOW series AS (PARTITION BY pair ORDER BY day)
