SELECT
    data_source, currency_pair, timestamp, month,
    position - min(position) OVER (PARTITION BY data_source, currency_pair, month) AS position,
    sha256(printf(
        '%s|%s|%.10f|ECB_REFERENCE_RATE', rate_date::TEXT, replace(currency_pair, '/', '|'),
        -- printf would round an exact tie to even.
        if(close * 2048 % 2 = 1, close + 2e-11, close))) AS leaf_hash
FROM $rates_in_order
