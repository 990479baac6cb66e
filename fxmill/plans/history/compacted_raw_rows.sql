-- uses: typed_quotes
WITH grouped AS (
  SELECT *, CASE WHEN quote_id IS NULL THEN (inserted_at, source_file, source_pos) END AS own_position FROM typed_quotes
)
SELECT inserted_at, source_file, source_pos, raw_data,
  count(*) OVER deliveries AS copies, min(inserted_at) OVER deliveries AS first_inserted_at
FROM grouped WINDOW deliveries AS (PARTITION BY code, codein, epoch, own_position)
QUALIFY row_number() OVER (deliveries ORDER BY inserted_at DESC, source_file DESC, source_pos DESC) = 1
