-- uses: latest_pair_quotes
SELECT * FROM latest_pair_quotes WHERE bid > 0
