WITH figures AS (
    SELECT run_date, metric AS name, metric_value AS amount FROM run_totals
    WHERE metric IN ('total_rows_read', 'total_clean', 'total_quarantine', 'total_discard')
    UNION
    SELECT run_date, reason, reason_count FROM run_reasons
    WHERE reason IN ('invalid_vehicle_year_range', 'discard_missing_id')
)
SELECT run_date,
    max(amount) FILTER (name = 'total_rows_read') AS rows_read,
    max(amount) FILTER (name = 'total_clean') AS clean_rows,
    max(amount) FILTER (name = 'total_quarantine') AS quarantine_rows,
    max(amount) FILTER (name = 'total_discard') AS discard_rows,
    coalesce(max(amount) FILTER (name = 'invalid_vehicle_year_range'), 0) AS year_reasons,
    coalesce(max(amount) FILTER (name = 'discard_missing_id'), 0) AS id_reasons,
    CASE
        WHEN count(name) > count(DISTINCT name) THEN 'conflicting'
        WHEN count(*) FILTER (name LIKE 'total%') < 4 THEN 'incomplete'
        WHEN clean_rows::HUGEINT + quarantine_rows + discard_rows <> rows_read
            OR id_reasons <> discard_rows
            OR year_reasons < quarantine_rows
            OR year_reasons > quarantine_rows::HUGEINT + discard_rows THEN 'unbalanced'
        ELSE 'ok'
    END AS status
FROM (SELECT run_date FROM run_totals UNION SELECT run_date FROM run_reasons)
LEFT JOIN figures USING (run_date)
GROUP BY run_date
