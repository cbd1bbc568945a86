WITH days AS (
    SELECT file_month, unnest(generate_series(file_month, last_day(file_month), INTERVAL 1 DAY))::DATE AS pickup_date,
           file_month = (SELECT max(file_month) FROM yellow_trips) AS is_newest
    FROM (SELECT DISTINCT file_month FROM yellow_trips)
), counted AS (
    SELECT pickup_date, is_newest, dayofweek(pickup_date) AS weekday, count(trips.file_month) AS actual_rows
    FROM days
    LEFT JOIN yellow_trips AS trips ON trips.file_month = days.file_month AND tpep_pickup_datetime::DATE = pickup_date
    GROUP BY ALL
)
SELECT pickup_date, actual_rows, expected_rows, actual_rows < expected_rows / 2 AS suspect
FROM counted
JOIN (SELECT weekday, avg(actual_rows) AS expected_rows FROM counted WHERE NOT is_newest GROUP BY ALL) USING (weekday)
WHERE is_newest
