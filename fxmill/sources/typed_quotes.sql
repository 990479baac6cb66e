-- Every raw row with its typed fields.
SELECT *, make_timestamp(epoch * 1000000) AS quoted_at, md5(code || '-' || epoch) AS quote_id
FROM (
  SELECT raw_data, inserted_at, source_file, source_pos, doc,
    text_of(doc, 'code') AS code, text_of(doc, 'codein') AS codein,
    number_of(doc, 'bid') AS bid, number_of(doc, 'ask') AS ask,
    number_of(doc, 'high') AS high, number_of(doc, 'low') AS low,
    number_of(doc, 'varBid') AS bid_change, number_of(doc, 'pctChange') AS source_pct_change,
    seconds_of(doc, 'timestamp') AS epoch
  FROM (SELECT *, try_cast(raw_data AS JSON) AS doc FROM raw_quotes)
)
