WITH delivered AS (
    SELECT export_id, file_id, row_no, map(list(column_name), list(field_value)) AS sent
    FROM scan_export_fields
    JOIN export_files USING (file_id)
    ANTI JOIN (SELECT * FROM ragged_records WHERE kind = 'long') USING (file_id, row_no)
    WHERE file_name = 'Datasheets.csv'
    GROUP BY ALL
), last_records AS (
    SELECT export_id, sent
    FROM delivered
    WHERE sent['id'] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY export_id, sent['id'] ORDER BY file_id DESC, row_no DESC) = 1
)
SELECT sent['id'] AS id,
       arg_max_null(sent['name'], export_id) FILTER (map_contains(sent, 'name')) AS name,
       arg_max_null(if(sent['faction_id'] = '', 'UN', sent['faction_id']), export_id)
           FILTER (map_contains(sent, 'faction_id')) AS faction_id,
       arg_max_null(sent['legend'], export_id) FILTER (map_contains(sent, 'legend')) AS legend,
       arg_max_null(sent['role'], export_id) FILTER (map_contains(sent, 'role')) AS role,
       arg_max_null(lower(nullif(sent['virtual'], '')) = 'true', export_id) AS virtual,
       arg_max_null(sent['link'], export_id) FILTER (map_contains(sent, 'link')) AS link,
       min(export_id) AS inserted_in, max(export_id) AS updated_in
FROM last_records
GROUP BY sent['id']
