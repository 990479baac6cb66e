-- uses: judged_responses
WITH pairs AS (
  SELECT DISTINCT pair, len(string_split(pair, '-')) = 2 AS valid FROM currency_pairs
), latest AS (
  SELECT * FROM judged_responses
  QUALIFY row_number() OVER (PARTITION BY pair ORDER BY requested_at DESC, response_id DESC) = 1
)
SELECT p.pair, valid,
  CASE WHEN valid THEN split_part(p.pair, '-', 1) END AS base_code,
  CASE WHEN valid THEN split_part(p.pair, '-', 2) END AS quote_code,
  CASE WHEN valid THEN '/json/daily/' || p.pair || '/30' END AS request_path,
  response_id, status, len(elements) AS elements
FROM pairs p LEFT JOIN latest l ON valid AND p.pair = l.pair
