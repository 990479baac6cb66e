-- uses: typed_quotes
SELECT
  row_number() OVER (
    ORDER BY code NULLS LAST, quoted_at DESC NULLS FIRST, inserted_at DESC, source_file DESC, source_pos DESC
  ) AS line,
  code AS currency_code, quoted_at, bid, ask
FROM typed_quotes
