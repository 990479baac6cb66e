-- uses: daily_closes
SELECT direct.pair, direct.day, direct.close AS direct_rate, base.close / quote.close AS implied_rate,
  direct_rate / implied_rate AS ratio, ratio > 1.01::DOUBLE OR ratio < 0.99::DOUBLE AS flagged
FROM daily_closes direct
JOIN daily_closes base ON base.day = direct.day AND base.pair = split_part(direct.pair, '-', 1) || '-BRL'
JOIN daily_closes quote ON quote.day = direct.day AND quote.pair = split_part(direct.pair, '-', 2) || '-BRL'
WHERE len(string_split(direct.pair, '-')) = 2 AND NOT list_contains(string_split(direct.pair, '-'), 'BRL')
