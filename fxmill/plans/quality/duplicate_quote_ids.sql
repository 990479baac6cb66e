-- uses: typed_quotes
SELECT quote_id, code AS currency_code, quoted_at, count(*) AS copies,
  count(DISTINCT (inserted_at, source_file)) AS loads, count(DISTINCT bid) AS distinct_bids,
  min(inserted_at) AS first_inserted_at, max(inserted_at) AS last_inserted_at
FROM typed_quotes WHERE quote_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
