WITH texts AS (
  SELECT 'document' AS kind, row_number() OVER () AS number, doc_id AS id, text FROM documents
  UNION ALL
  SELECT DISTINCT 'item', 0, item_id, text FROM benchmark
), terms AS (
  SELECT kind, number, id, term, count(*) AS tf
  FROM (
    SELECT *, unnest(regexp_extract_all(
      translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
  )
  GROUP BY ALL
), postings AS (
  SELECT *, sum(tf) OVER (PARTITION BY number) AS length, count(*) OVER (PARTITION BY term) AS df,
    count(DISTINCT number) OVER () AS all_documents, sum(tf) OVER () AS all_terms
  FROM terms
  WHERE kind = 'document'
), scores AS (
  SELECT item.id AS item_id, posting.id AS doc_id, sum(
    item.tf * floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1)))::BIGINT
    * (1000000000 * posting.tf // (1000 * posting.tf + 8 * (25 + 75 * length * all_documents // all_terms)))
  )::BIGINT AS score
  FROM terms item JOIN postings posting USING (term)
  WHERE item.kind = 'item'
  GROUP BY item.id, posting.number, posting.id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
