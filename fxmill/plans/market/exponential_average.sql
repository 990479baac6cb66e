-- uses: priced_quotes
SELECT code, codein, quoted_at, bid,
  list_reduce(
    list(bid) OVER (PARTITION BY code, codein ORDER BY quoted_at), lambda so_far, next: 0.25 * next + 0.75 * so_far
  ) AS ema
FROM priced_quotes
