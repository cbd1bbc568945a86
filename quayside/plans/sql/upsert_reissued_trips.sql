SELECT * FROM reissued_trips
UNION ALL
SELECT * FROM yellow_trips AS y
WHERE NOT EXISTS (
    FROM reissued_trips AS r
    WHERE r.file_month = y.file_month
      AND r.vendorid IS NOT DISTINCT FROM y.vendorid
      AND r.tpep_pickup_datetime IS NOT DISTINCT FROM y.tpep_pickup_datetime
      AND r.tpep_dropoff_datetime IS NOT DISTINCT FROM y.tpep_dropoff_datetime
      AND r.pulocationid IS NOT DISTINCT FROM y.pulocationid
      AND r.dolocationid IS NOT DISTINCT FROM y.dolocationid
)
