SELECT DISTINCT file_name FROM declared_columns
