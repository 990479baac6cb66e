-- uses: daily_closes
SELECT pair, (row_number() OVER (PARTITION BY pair ORDER BY day DESC))::INTEGER AS recency, day, tick_id, quoted_at,
  close AS bid, CASE WHEN isfinite(ask) THEN ask END AS ask
FROM daily_closes QUALIFY recency <= 30
