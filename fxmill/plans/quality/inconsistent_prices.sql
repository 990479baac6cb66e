-- uses: latest_pair_quotes
SELECT code, codein, quoted_at, rule, bid, ask, high, low
FROM (
  SELECT *, 'not_positive' AS rule FROM latest_pair_quotes WHERE bid <= 0 OR ask <= 0 OR high <= 0 OR low <= 0
  UNION ALL SELECT *, 'crossed' FROM latest_pair_quotes WHERE bid > ask
  UNION ALL SELECT *, 'inverted_range' FROM latest_pair_quotes WHERE low > high
  UNION ALL SELECT *, 'outside_range' FROM latest_pair_quotes WHERE low <= high AND bid NOT BETWEEN low AND high
)
