-- uses: daily_closes
WITH closes AS (
  SELECT left(pair, -4) AS currency, day, close, close / lag(close) OVER (PARTITION BY pair ORDER BY day) - 1 AS change
  FROM daily_closes WHERE suffix(pair, '-BRL')
), positions AS (
  SELECT account_id, currency, close, coalesce(balance * close, 0) AS position
  FROM (
    SELECT account_id, currency, sum(amount)::DOUBLE AS balance FROM (SELECT DISTINCT * FROM foreign_payments)
    WHERE account_id IS NOT NULL AND amount IS NOT NULL AND currency != 'BRL' GROUP BY ALL
  ) LEFT JOIN (SELECT currency, arg_max(close, day) AS close FROM closes GROUP BY currency) USING (currency)
), losses AS (
  SELECT account_id, day, 0 - sum(position * coalesce(change, 0)) AS loss
  FROM positions CROSS JOIN (SELECT DISTINCT day FROM closes WHERE change IS NOT NULL)
  LEFT JOIN closes USING (currency, day)
  GROUP BY ALL
), bad_days AS (
  FROM losses
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY loss DESC)
    = ceil(count(*) OVER (PARTITION BY account_id) / 20)
)
SELECT account_id, sum(position) AS exposure_brl, count(*) FILTER (close IS NULL) AS unpriced, any_value(loss) AS var_95
FROM positions LEFT JOIN bad_days USING (account_id) GROUP BY account_id
