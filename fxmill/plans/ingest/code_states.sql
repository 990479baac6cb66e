-- uses: judged_responses
WITH found AS (
  SELECT pair, field, split_part(pair, '-', side) AS expected, json_extract(element, '$.' || field) AS value
  FROM (SELECT pair, unnest(elements) AS element FROM judged_responses WHERE reason IS NULL),
    (VALUES ('code', 1), ('codein', 2)) AS fields(field, side)
), states AS (
  SELECT pair, field,
    CASE
      WHEN value IS NULL THEN 'absent'
      WHEN is_falsy(value) THEN 'falsy'
      WHEN json_type(value) = 'VARCHAR' AND (value ->> '$') = expected THEN 'matching'
      ELSE 'conflicting'
    END AS state
  FROM found
)
SELECT pair, field, count(*) AS elements,
  count(*) FILTER (state = 'absent') AS absent, count(*) FILTER (state = 'falsy') AS falsy,
  count(*) FILTER (state = 'matching') AS matching, count(*) FILTER (state = 'conflicting') AS conflicting
FROM states GROUP BY ALL
