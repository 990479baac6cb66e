WITH recorded AS (
  SELECT source_file, loaded_at, sum(row_count)::BIGINT AS ledger_rows
  FROM (SELECT DISTINCT * FROM load_ledger) GROUP BY ALL
), stored AS (
  SELECT source_file, inserted_at AS loaded_at, count(*) AS row_total, count(DISTINCT source_pos) AS positions
  FROM raw_quotes GROUP BY ALL
)
SELECT source_file, loaded_at, ledger_rows,
  coalesce(row_total, 0) AS raw_rows, coalesce(positions, 0) AS distinct_positions,
  CASE
    WHEN ledger_rows IS NULL THEN 'unrecorded'
    WHEN raw_rows = ledger_rows AND distinct_positions = ledger_rows THEN 'ok'
    WHEN raw_rows = 0 THEN 'lost'
    WHEN distinct_positions < ledger_rows THEN 'short'
    ELSE 'excess'
  END AS status
FROM recorded FULL JOIN stored USING (source_file, loaded_at)
