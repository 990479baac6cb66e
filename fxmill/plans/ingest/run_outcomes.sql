-- uses: judged_responses
WITH attempts AS (
  SELECT run_id, attempt, count(*) AS responses, count(reason) AS faults FROM judged_responses GROUP BY ALL
), runs AS (
  SELECT run_id, count(*) AS attempts,
    CASE
      WHEN arg_min(faults, attempt) = 0 THEN 'passed'
      WHEN bool_or(faults = 0) THEN 'retried'
      ELSE 'failed'
    END AS outcome,
    sum(responses)::BIGINT AS responses, sum(faults)::BIGINT AS faulty_responses
  FROM attempts GROUP BY run_id
), first_faults AS (
  SELECT run_id, pair AS first_pair, status AS first_status, reason AS first_reason
  FROM judged_responses WHERE reason IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY attempt, requested_at, response_id) = 1
)
SELECT * FROM runs LEFT JOIN first_faults USING (run_id)
