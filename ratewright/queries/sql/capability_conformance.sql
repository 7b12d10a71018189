SELECT
    data_source, currency_pair,
    count(p.priority) > 0 AS registered,
    count(*) AS total_rows,
    count(*) FILTER (r.source_kind = 'reference_rate' AND coalesce(open, high, low) IS NOT NULL)
        AS made_up_ohlc_rows,
    if(registered, count(volume) FILTER (NOT supports_volume), NULL) AS made_up_volume_rows,
    if(registered, count(*) FILTER (r.source_kind <> p.source_kind), NULL) AS wrong_kind_rows
FROM fx_rates r LEFT JOIN fx_providers p USING (data_source)
GROUP BY data_source, currency_pair
