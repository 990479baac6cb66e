-- uses: daily_closes
WITH paired AS (
  SELECT p.pair, b.pair AS benchmark,
    ln(p.close / lag(p.close) OVER days) AS own, ln(b.close / lag(b.close) OVER days) AS theirs
  FROM daily_closes p JOIN daily_closes b ON p.day = b.day AND p.pair <> b.pair
  WHERE b.pair IN ('USD-BRL', 'EUR-BRL', 'BTC-BRL')
  WINDOW days AS (PARTITION BY p.pair, b.pair ORDER BY p.day)
)
SELECT pair, benchmark, count(own) AS return_count,
  CASE WHEN min(own) < max(own) AND min(theirs) < max(theirs) THEN corr(own, theirs) END AS correlation,
  CASE WHEN min(theirs) < max(theirs) THEN regr_slope(own, theirs) END AS beta
FROM paired GROUP BY ALL HAVING count(own) >= 20
