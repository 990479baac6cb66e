-- uses: distinct_ticks
WITH payments AS (
  SELECT DISTINCT * FROM foreign_payments WHERE currency <> 'BRL' AND amount IS NOT NULL AND booked_at IS NOT NULL
)
SELECT payment_id, currency, tick_id, bid AS rate, amount::DOUBLE * bid AS amount_brl
FROM payments p LEFT JOIN distinct_ticks t
  ON t.pair = p.currency || '-BRL' AND t.received_at <= p.received_at
  AND t.quoted_at BETWEEN p.booked_at - INTERVAL 24 HOUR AND p.booked_at
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY t.quoted_at DESC, tick_id DESC) = 1
