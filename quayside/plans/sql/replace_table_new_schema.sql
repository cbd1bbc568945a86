SELECT * FROM app_trips
