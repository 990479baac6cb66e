-- uses: daily_rates
WITH in_brl AS (SELECT * FROM daily_rates WHERE codein = 'BRL')
SELECT own.code, own.day, own.rate AS in_brl,
  own.rate / arg_max(unit.rate, unit.day) FILTER (unit.code = 'USD') AS in_usd,
  own.rate / arg_max(unit.rate, unit.day) FILTER (unit.code = 'EUR') AS in_eur,
  own.rate / arg_max(unit.rate, unit.day) FILTER (unit.code = 'BTC') AS in_btc
FROM in_brl own
LEFT JOIN (SELECT * FROM in_brl WHERE code IN ('USD', 'EUR', 'BTC')) unit ON unit.day BETWEEN own.day - 7 AND own.day
GROUP BY own.code, own.day, own.rate
