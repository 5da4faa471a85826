WITH arrivals AS (
    SELECT * FROM energy_feed UNION ALL BY NAME SELECT * FROM {{extract_energy_csv}}
)
SELECT * FROM (
    WITH energy_feed AS (
        SELECT * REPLACE (row_number() OVER (ORDER BY seq NULLS LAST, file_id, line_no) AS seq) FROM arrivals
    )
    SELECT * FROM {{clean_energy}}
)
