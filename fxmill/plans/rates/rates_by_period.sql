-- uses: daily_rates
SELECT code, codein, period_kind, date_trunc(period_kind, day)::DATE AS period_start, count(*) AS rate_days,
  avg(rate) AS average_rate, min(rate) AS low_rate, max(rate) AS high_rate, arg_max(rate, day) AS closing_rate
FROM daily_rates, (VALUES ('month'), ('quarter'), ('year')) AS kinds(period_kind)
GROUP BY ALL
