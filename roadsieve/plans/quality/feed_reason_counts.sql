SELECT run_date, reason, count(*) AS count
FROM (SELECT run_date, unnest(string_split(dq_reasons, ';')) AS reason FROM feed WHERE route <> 'clean')
GROUP BY ALL
