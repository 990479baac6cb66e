-- uses: priced_quotes
WITH averaged AS (
  SELECT code, codein, quoted_at, bid,
    avg(bid) OVER (series ROWS 6 PRECEDING) AS ma7, avg(bid) OVER (series ROWS 29 PRECEDING) AS ma30
  FROM priced_quotes WINDOW series AS (PARTITION BY code, codein ORDER BY quoted_at)
  QUALIFY row_number() OVER series >= 30
), sided AS (
  SELECT *, CASE WHEN ma7 / ma30 > 1.000000001 THEN 'up' WHEN ma7 / ma30 < 0.999999999 THEN 'down' END AS side
  FROM averaged
)
SELECT code, codein, quoted_at, side, bid, ma7, ma30 FROM sided WHERE side IS NOT NULL
QUALIFY side <> lag(side) OVER (PARTITION BY code, codein ORDER BY quoted_at)
