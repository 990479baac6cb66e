-- Every response with its elements, and the reason why it is faulty, if it is.
SELECT *,
  CASE
    WHEN status IS DISTINCT FROM 200 THEN 'status'
    WHEN elements IS NULL THEN 'body'
    WHEN len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) > 0 THEN 'body'
    WHEN len(string_split(pair, '-')) <> 2 THEN 'pair'
  END AS reason
FROM (
  SELECT *, CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') END AS elements
  FROM (SELECT *, try_cast(body AS JSON) AS doc FROM api_responses)
)
