SELECT DISTINCT * FROM quote_ticks WHERE pair IS NOT NULL AND quoted_at IS NOT NULL AND isfinite(bid) AND bid > 0
