WITH described AS (
  SELECT ROW_NUMBER() OVER () AS position, column_name, column_type FROM (DESCRIBE order_lines)
)
SELECT CAST(position AS INTEGER) AS position, column_name,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date'
                        WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(column_type) END AS data_type,
       (SELECT COUNT(*) FROM order_lines) AS row_count,
       CAST((SELECT COUNT(*) FROM described) AS INTEGER) AS column_count
FROM described
ORDER BY position
