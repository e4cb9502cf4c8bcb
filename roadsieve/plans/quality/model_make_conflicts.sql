SELECT model AS vehicle_model,
    sum(n)::BIGINT AS row_count,
    count(*) AS make_count,
    first(make_label ORDER BY n DESC, make_label) AS usual_make,
    (sum(n) - max(n))::BIGINT AS conflicting_rows
FROM (SELECT label_of(vehicle_model) AS model, make_label, count(*) AS n FROM silver GROUP BY ALL)
WHERE model <> 'UNKNOWN' AND make_label <> 'UNKNOWN'
GROUP BY model
HAVING count(*) > 1
