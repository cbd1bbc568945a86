SELECT *,
       CASE
           WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_time'
           WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'time_order'
           WHEN NOT EXISTS (FROM taxi_zones WHERE locationid = pulocationid)
             OR NOT EXISTS (FROM taxi_zones WHERE locationid = dolocationid) THEN 'unknown_zone'
           WHEN trip_distance IS NULL OR NOT isfinite(trip_distance) OR trip_distance < 0 THEN 'bad_distance'
           WHEN total_amount IS NULL OR NOT isfinite(total_amount) THEN 'bad_amount'
           ELSE 'loaded'
       END AS outcome
FROM yellow_trips
