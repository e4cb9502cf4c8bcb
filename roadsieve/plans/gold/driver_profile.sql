WITH drivers AS (
    SELECT crash_year,
        label_of(s.driver_sex) AS driver_sex,
        label_of(s.driver_license_status) AS driver_license_status,
        list_distinct([label_of(contributing_factor_1), label_of(contributing_factor_2)]) AS factors
    FROM silver s
    WHERE crash_year IS NOT NULL
),
leading_factors AS (
    SELECT crash_year, driver_sex, driver_license_status, factor, count(*) AS citing
    FROM (SELECT *, unnest(factors) AS factor FROM drivers)
    WHERE factor <> 'UNKNOWN'
    GROUP BY crash_year, driver_sex, driver_license_status, factor
    QUALIFY row_number() OVER (
        PARTITION BY crash_year, driver_sex, driver_license_status ORDER BY citing DESC, factor
    ) = 1
)
SELECT crash_year, driver_sex, driver_license_status, vehicles,
    vehicles / sum(vehicles) OVER (PARTITION BY crash_year) AS year_share,
    factor AS top_factor,
    coalesce(citing, 0) AS top_factor_vehicles
FROM (SELECT crash_year, driver_sex, driver_license_status, count(*) AS vehicles FROM drivers GROUP BY ALL)
LEFT JOIN leading_factors USING (crash_year, driver_sex, driver_license_status)
