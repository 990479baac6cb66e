-- uses: typed_quotes
SELECT quote_id, code AS currency_code, quoted_at, bid, inserted_at, source_file
FROM typed_quotes WHERE quote_id IS NOT NULL AND quoted_at >= inserted_at - INTERVAL 60 DAY
QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY inserted_at, source_file, source_pos) = 1
