WITH months AS (
    SELECT type_label AS vehicle_type, date_trunc('month', crash_day)::DATE AS crash_month, count(*) AS vehicles
    FROM silver
    WHERE crash_day IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
    m.vehicles / sum(m.vehicles) OVER (PARTITION BY m.crash_month) AS month_share,
    sum(if(date_diff('month', e.crash_month, m.crash_month) < 12, e.vehicles, 0))::BIGINT AS trailing_year,
    sum(if(date_diff('month', e.crash_month, m.crash_month) = 12, e.vehicles, 0))::BIGINT AS year_earlier
FROM months m
JOIN months e ON e.vehicle_type = m.vehicle_type AND e.crash_month <= m.crash_month
GROUP BY m.vehicle_type, m.crash_month, m.vehicles
