-- uses: distinct_ticks
SELECT pair, quoted_at::DATE AS day, tick_id, quoted_at, bid AS close, ask FROM distinct_ticks
QUALIFY row_number() OVER (PARTITION BY pair, quoted_at::DATE ORDER BY quoted_at DESC, tick_id DESC) = 1
