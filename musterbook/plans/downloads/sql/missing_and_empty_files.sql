WITH expected AS (
    SELECT DISTINCT export_id, unnest((SELECT list(file_name) FROM declared_files)) AS file_name FROM export_files
), totals AS (
    SELECT export_id, file_name, count(file_id) AS pieces, count(*) FILTER (success) AS readable_pieces,
           coalesce(sum(row_count), 0)::BIGINT AS row_count, coalesce(sum(file_size), 0)::BIGINT AS file_size
    FROM expected LEFT JOIN validate_export_files USING (export_id, file_name)
    GROUP BY ALL
)
SELECT *, CASE WHEN pieces = 0 THEN 'missing'
               WHEN readable_pieces = 0 THEN 'failed'
               WHEN row_count = 0 THEN 'empty'
               WHEN readable_pieces < pieces THEN 'partial'
               ELSE 'complete'
          END AS status
FROM totals
