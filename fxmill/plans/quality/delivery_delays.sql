SELECT pair, date_trunc('month', quoted_at)::DATE AS month, count(DISTINCT tick_id) AS ticks,
  count(*) - count(DISTINCT tick_id) AS redeliveries,
  count(DISTINCT tick_id) FILTER (received_at < quoted_at) AS early,
  count(DISTINCT tick_id) FILTER (received_at > quoted_at + INTERVAL 1 MINUTE) AS over_1_minute,
  count(DISTINCT tick_id) FILTER (received_at > quoted_at + INTERVAL 2 HOUR) AS over_2_hours,
  count(DISTINCT tick_id) FILTER (received_at > quoted_at + INTERVAL 3 DAY) AS over_3_days,
  max(epoch_us(received_at) - epoch_us(quoted_at)) / 1e6 AS max_delay_seconds
FROM quote_ticks WHERE pair IS NOT NULL AND quoted_at IS NOT NULL GROUP BY ALL
