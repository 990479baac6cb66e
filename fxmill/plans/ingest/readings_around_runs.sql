-- uses: typed_quotes
WITH loaded AS (
  SELECT *, date_trunc('quarter', inserted_at)::DATE AS load_quarter FROM typed_quotes
), readings AS (
  FROM (SELECT DISTINCT load_quarter AS run_quarter FROM loaded),
    (VALUES ('stopped'), ('done')) phases(phase), (VALUES ('staging'), ('fact')) models(model)
), shown AS (
  FROM readings JOIN loaded ON load_quarter < run_quarter OR (load_quarter = run_quarter AND phase = 'done')
  QUALIFY model = 'staging' OR (quote_id IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY run_quarter, phase, model, code, epoch ORDER BY inserted_at DESC, source_file DESC, source_pos DESC
  ))
)
SELECT run_quarter, phase, model, count(source_pos) AS row_count, max(quoted_at) AS newest_quote, avg(bid) AS mean_bid
FROM readings LEFT JOIN shown USING (run_quarter, phase, model) GROUP BY ALL
