WITH RECURSIVE located AS (
    SELECT floor(lat * 1000)::INT AS cell_lat, floor(lon * 1000)::INT AS cell_lon, *
    FROM (
        SELECT crashes.persons_injured, crashes.persons_killed, label_of(c.street_name) AS street,
            if(is_number(c.north), try_cast(c.north AS DECIMAL(33, 28)), NULL) AS lat,
            if(is_number(c.east), try_cast(c.east AS DECIMAL(33, 28)), NULL) AS lon
        FROM crashes
        JOIN (SELECT *, tidy(latitude) AS north, tidy(longitude) AS east FROM bronze_crashes) c ON row_id = crash_row_id
        WHERE crashes.collision_id <> '0'
    )
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
),
dense AS (
    SELECT cell_lat, cell_lon FROM located GROUP BY cell_lat, cell_lon QUALIFY count(*) > 2 * avg(count(*)) OVER ()
),
reached AS (
    SELECT cell_lat, cell_lon, [cell_lat, cell_lon] AS origin FROM dense
    UNION
    SELECT d.cell_lat, d.cell_lon, origin
    FROM reached r JOIN dense d ON abs(r.cell_lat - d.cell_lat) <= 1 AND abs(r.cell_lon - d.cell_lon) <= 1
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY lowest, street) AS on_street
    FROM located JOIN (SELECT cell_lat, cell_lon, min(origin) AS lowest FROM reached GROUP BY ALL) USING (cell_lat, cell_lon)
)
SELECT lowest[1] AS cell_lat, lowest[2] AS cell_lon,
    count(DISTINCT (m.cell_lat, m.cell_lon)) AS cells,
    count(*) AS collisions,
    sum(greatest(persons_injured, 0))::BIGINT AS persons_injured,
    sum(greatest(persons_killed, 0))::BIGINT AS persons_killed,
    first(street ORDER BY on_street DESC, street) FILTER (street <> 'UNKNOWN') AS top_street
FROM members m
GROUP BY lowest
