SELECT run_date::VARCHAR AS run_date, nullif(metric, '') AS metric, metric_value AS value,
    NULL::VARCHAR AS reason, NULL::BIGINT AS count
FROM run_totals
UNION ALL
SELECT run_date::VARCHAR, 'dq_reason_count', reason_count, nullif(reason, ''), reason_count
FROM run_reasons
