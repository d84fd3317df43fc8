SELECT export_id, time_bucket(INTERVAL 10 MINUTES, fetched_at) AS window_start, count(*) AS pieces,
       count(*) FILTER (NOT success) AS failed, count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (has_issues) AS with_issues,
       sum(row_count)::BIGINT AS total_rows, sum(file_size)::BIGINT AS total_bytes
FROM validate_export_files JOIN export_files USING (file_id, export_id)
GROUP BY ALL
