-- uses: distinct_ticks
WITH used AS (
  SELECT DISTINCT *, date_trunc('month', booked_at)::DATE AS booked_month FROM foreign_payments
  WHERE account_id IS NOT NULL AND currency <> 'BRL' AND amount IS NOT NULL AND booked_at IS NOT NULL
), balances AS (
  SELECT account_id, currency, month::DATE AS month, sum(amount)::DECIMAL(28, 4) AS balance
  FROM (
    SELECT *, unnest(generate_series(booked_month, (SELECT max(booked_month) FROM used), INTERVAL 1 MONTH)) AS month
    FROM used
  )
  GROUP BY ALL
), instants AS (
  SELECT * FROM distinct_ticks QUALIFY tick_id = max(tick_id) OVER (PARTITION BY pair, quoted_at)
), valued AS (
  SELECT b.*, t.bid AS rate
  FROM balances b ASOF LEFT JOIN instants t
    ON t.pair = b.currency || '-BRL' AND b.month + INTERVAL 1 MONTH > t.quoted_at
)
SELECT *, balance::DOUBLE * rate AS value_brl,
  (lag(balance) OVER months)::DOUBLE * (rate - lag(rate) OVER months) AS fx_gain
FROM valued WINDOW months AS (PARTITION BY account_id, currency ORDER BY month)
