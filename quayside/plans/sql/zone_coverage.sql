WITH ids AS (
    SELECT locationid FROM taxi_zones
    UNION SELECT pulocationid FROM yellow_trips
    UNION SELECT dolocationid FROM yellow_trips
), counted AS (
    SELECT locationid,
           (SELECT count(*) FROM yellow_trips WHERE pulocationid = locationid) AS pickups,
           (SELECT count(*) FROM yellow_trips WHERE dolocationid = locationid) AS dropoffs
    FROM ids WHERE locationid IS NOT NULL
)
SELECT counted.locationid, zone_name,
       CASE
           WHEN taxi_zones.locationid IS NULL THEN 'unknown'
           WHEN pickups + dropoffs = 0 THEN 'unused'
           ELSE 'used'
       END AS status,
       pickups, dropoffs
FROM counted LEFT JOIN taxi_zones ON counted.locationid = taxi_zones.locationid
