-- uses: judged_responses
WITH passing AS (
  SELECT * FROM judged_responses QUALIFY count(reason) OVER (PARTITION BY run_id, attempt) = 0
), latest AS (
  SELECT * FROM passing
  QUALIFY row_number() OVER (PARTITION BY pair ORDER BY requested_at DESC, response_id DESC) = 1
), quotes AS (
  SELECT pair, place - 1 AS position, quote, quote -> '$.code' AS given_code, quote -> '$.codein' AS given_codein
  FROM (SELECT pair, unnest(elements) AS quote, generate_subscripts(elements, 1) AS place FROM latest)
)
SELECT pair || '.json' AS file_name, position,
  CASE WHEN is_falsy(given_code) THEN split_part(pair, '-', 1) ELSE text_of(quote, 'code') END AS code,
  CASE WHEN is_falsy(given_codein) THEN split_part(pair, '-', 2) ELSE text_of(quote, 'codein') END AS codein,
  text_of(quote, 'name') AS name, number_of(quote, 'bid') AS bid, seconds_of(quote, 'timestamp') AS epoch
FROM quotes
