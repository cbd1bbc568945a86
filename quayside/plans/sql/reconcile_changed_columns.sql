WITH singles AS (
    SELECT in_source, file_month,
           [vendorid, epoch_us(tpep_pickup_datetime), epoch_us(tpep_dropoff_datetime),
            pulocationid, dolocationid]::VARCHAR AS trip,
           store_and_fwd_flag,
           (COLUMNS('count|distance|ratecode|payment|amount|extra|tax|surcharge|fee') + 0)::VARCHAR
    FROM (SELECT *, true AS in_source FROM reissued_trips UNION ALL SELECT *, false FROM yellow_trips)
    QUALIFY count(*) OVER (PARTITION BY in_source, file_month, trip) = 1
), cells AS (
    FROM singles UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (in_source, file_month, trip))))
)
SELECT file_month, column_name,
       count(*) AS pair_count,
       count(*) FILTER (later.cell IS DISTINCT FROM earlier.cell) AS changed,
       count(*) FILTER (later.cell IS NULL AND earlier.cell IS NOT NULL) AS became_null,
       count(*) FILTER (later.cell IS NOT NULL AND earlier.cell IS NULL) AS became_filled
FROM (FROM cells WHERE in_source) AS later
JOIN (FROM cells WHERE NOT in_source) AS earlier USING (file_month, trip, column_name)
GROUP BY ALL
