SELECT table_name, ordinal_position::INTEGER AS ordinal, column_name,
       CASE data_type
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'INTEGER' THEN 'int'
           WHEN 'BLOB' THEN 'binary'
           WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
           WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
           WHEN 'DOUBLE[]' THEN 'array<double>'
           WHEN 'STRUCT(kind VARCHAR, seats INTEGER)' THEN 'struct<kind:string,seats:int>'
           ELSE lower(data_type)
       END AS data_type
FROM information_schema.columns
WHERE table_name IN ('yellow_trips', 'legacy_trips', 'app_trips')
