WITH unfolded AS (
    SELECT file_id, file_name, unnest(header) AS raw_name, generate_subscripts(header, 1)::INTEGER AS field_no
    FROM piece_records
    WHERE row_no = 0
)
SELECT *, regexp_replace(replace(raw_name, chr(65279), ''),
                         '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS clean_name
FROM unfolded
