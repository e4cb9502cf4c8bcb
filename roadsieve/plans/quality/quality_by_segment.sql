SELECT vehicle_type, state_registration,
    count(*) AS rows_read,
    count(*) FILTER (route = 'quarantine') AS quarantine_rows,
    count(*) FILTER (route = 'discard') AS discard_rows,
    (quarantine_rows + discard_rows) / rows_read AS failure_rate
FROM (SELECT type_label AS vehicle_type, label_of(r.state_registration) AS state_registration, route FROM records r)
GROUP BY CUBE (vehicle_type, state_registration)
HAVING count(*) > 0
