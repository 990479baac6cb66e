-- uses: typed_quotes
SELECT quote_id, code AS currency_code, quoted_at, list(DISTINCT codein ORDER BY codein) AS quote_currencies,
  last(codein ORDER BY inserted_at, source_file, source_pos) AS winning_currency
FROM typed_quotes WHERE quote_id IS NOT NULL AND codein IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT codein) > 1
