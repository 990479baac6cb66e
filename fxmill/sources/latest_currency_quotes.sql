-- uses: typed_quotes
SELECT * FROM typed_quotes WHERE quote_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code, epoch ORDER BY inserted_at DESC, source_file DESC, source_pos DESC) = 1
