-- uses: daily_rates
SELECT code, codein, day + age AS day, rate, daily_rates.day AS rate_day, age AS age_days
FROM daily_rates, (SELECT unnest(range(8))::INTEGER AS age)
WHERE daily_rates.day + age <= (SELECT max(day) FROM daily_rates)
QUALIFY age = min(age) OVER (PARTITION BY code, codein, daily_rates.day + age)
