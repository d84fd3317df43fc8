WITH newest AS (
    SELECT r.datasheet_id, keyword, model,
           lower(nullif(is_faction_keyword, '')) = 'true' AS is_faction_keyword,
           r.snapshot_id, r.row_id
    FROM raw_keywords r
    SEMI JOIN load_datasheets d ON d.id = r.datasheet_id AND d.inserted_in <= r.snapshot_id
    QUALIFY r.snapshot_id = max(r.snapshot_id) OVER (PARTITION BY r.datasheet_id)
)
SELECT * EXCLUDE (snapshot_id, row_id), snapshot_id AS inserted_in
FROM newest n
WHERE keyword IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY datasheet_id, keyword)
