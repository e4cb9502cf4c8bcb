WITH neighbours AS (
    SELECT unique_id AS below, lead(unique_id) OVER (ORDER BY unique_id) AS above
    FROM (SELECT DISTINCT unique_id FROM current_records WHERE unique_id IS NOT NULL)
)
SELECT below + 1 AS gap_start, above - 1 AS gap_end, count(DISTINCT unique_id) AS known_elsewhere
FROM (FROM neighbours WHERE above::HUGEINT - below > 1)
LEFT JOIN records ON unique_id > below AND unique_id < above
GROUP BY below, above
