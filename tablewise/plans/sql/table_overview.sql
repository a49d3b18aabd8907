WITH pos AS (SELECT column_name, ordinal_position::INTEGER AS position, data_type FROM information_schema.columns WHERE table_name = 'loan_applications')
SELECT (SELECT count(*) FROM loan_applications) AS row_count, count(*)::INTEGER AS column_count,
       count(*) FILTER (WHERE (data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') OR data_type LIKE 'DECIMAL%'))::INTEGER AS numeric_columns,
       count(*) FILTER (WHERE data_type = 'VARCHAR')::INTEGER AS categorical_columns,
       count(*) FILTER (WHERE data_type IN ('DATE', 'TIMESTAMP'))::INTEGER AS datetime_columns
FROM pos
