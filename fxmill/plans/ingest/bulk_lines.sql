SELECT pair || '.jsonl' AS source_file,
  row_number() OVER (PARTITION BY pair ORDER BY quoted_at, tick_id) - 1 AS source_pos,
  tick_id, split_part(pair, '-', 1) AS code, split_part(pair, '-', 2) AS codein,
  CASE WHEN isfinite(bid) THEN bid END AS bid, CASE WHEN isfinite(ask) THEN ask END AS ask,
  CASE WHEN epoch_us(quoted_at) BETWEEN 0 AND 9999999999999999 THEN epoch_us(quoted_at) // 1000000 END AS epoch
FROM (SELECT DISTINCT * FROM quote_ticks WHERE quoted_at IS NOT NULL AND len(string_split(pair, '-')) = 2)
