WITH cells AS (
  SELECT 'quote_ticks' AS table_name, *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM quote_ticks) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'foreign_payments', *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM foreign_payments) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counts AS (
  SELECT table_name, column_name, value, count(*) AS copies FROM cells GROUP BY ALL
), known AS (
  SELECT 'quote_ticks' AS table_name, column_name, column_type FROM (DESCRIBE quote_ticks)
  UNION ALL
  SELECT 'foreign_payments', column_name, column_type FROM (DESCRIBE foreign_payments)
), results AS (
  SELECT rule_id,
    coalesce(sum(CASE
      WHEN rule_kind = 'not_null' AND value IS NULL THEN copies
      WHEN rule_kind = 'unique' AND value IS NOT NULL AND copies > 1 THEN 1
      WHEN rule_kind = 'accepted_values' AND NOT list_contains(accepted, value) THEN 1
    END), 0)::BIGINT AS failures
  FROM quality_rules JOIN known USING (table_name, column_name) LEFT JOIN counts USING (table_name, column_name)
  WHERE rule_kind IN ('unique', 'not_null')
    OR (rule_kind = 'accepted_values' AND column_type = 'VARCHAR' AND accepted IS NOT NULL)
  GROUP BY rule_id
)
SELECT rule_id, table_name, column_name, rule_kind, failures,
  CASE WHEN failures IS NULL THEN 'invalid' WHEN failures = 0 THEN 'passed' ELSE 'failed' END AS status
FROM quality_rules LEFT JOIN results USING (rule_id)
