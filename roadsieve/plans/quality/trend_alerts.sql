WITH runs AS (
    SELECT run_date,
        max(metric_value) FILTER (metric = 'total_rows_read') AS rows_read,
        max(metric_value) FILTER (metric = 'total_quarantine') AS quarantine_rows
    FROM run_totals
    GROUP BY run_date
    HAVING rows_read > 0 AND quarantine_rows IS NOT NULL
)
SELECT *,
    quarantine_rows / rows_read AS quarantine_rate,
    sum(quarantine_rows) OVER baseline / sum(rows_read) OVER baseline AS baseline_rate,
    coalesce(quarantine_rows * sum(rows_read) OVER baseline > 2 * sum(quarantine_rows) OVER baseline * rows_read, false)
        AS rate_alert,
    coalesce(2 * rows_read::HUGEINT * count(*) OVER baseline < sum(rows_read) OVER baseline, false) AS volume_alert
FROM runs
WINDOW baseline AS (ORDER BY run_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
