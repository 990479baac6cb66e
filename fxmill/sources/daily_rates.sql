-- uses: priced_quotes
SELECT code, codein, quoted_at::DATE AS day, arg_max(bid, quoted_at) AS rate FROM priced_quotes GROUP BY ALL
