-- uses: distinct_ticks
WITH instants AS (
  SELECT * FROM distinct_ticks QUALIFY tick_id = max(tick_id) OVER (PARTITION BY pair, quoted_at)
), judged AS (
  SELECT p.*, t.tick_id, t.bid,
    CASE
      WHEN currency IS NULL OR amount IS NULL OR booked_at IS NULL THEN 'incomplete'
      WHEN currency = 'BRL' THEN 'domestic'
      WHEN t.quoted_at >= booked_at - INTERVAL 168 HOUR THEN 'converted'
      ELSE 'no_rate'
    END AS status
  FROM (SELECT DISTINCT * FROM foreign_payments) p
  ASOF LEFT JOIN instants t ON t.pair = p.currency || '-BRL' AND p.booked_at >= t.quoted_at
)
SELECT payment_id, currency, status, CASE WHEN status = 'converted' THEN tick_id END AS tick_id,
  CASE status WHEN 'converted' THEN bid WHEN 'domestic' THEN 1 END AS rate, amount::DOUBLE * rate AS amount_brl
FROM judged
