WITH known AS (
    SELECT r.*, snapshot_id = (SELECT max(snapshot_id) FROM raw_keywords) AS is_newest
    FROM raw_keywords r
    SEMI JOIN load_datasheets d ON d.id = r.datasheet_id AND d.inserted_in <= r.snapshot_id
), stored AS (
    SELECT datasheet_id, keyword, model, lower(nullif(is_faction_keyword, '')) = 'true' AS is_faction_keyword
    FROM known
    WHERE NOT is_newest
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY datasheet_id)
        AND row_id = max(row_id) OVER (PARTITION BY datasheet_id, keyword, snapshot_id)
        AND keyword IS NOT NULL
)
SELECT *, false AS appended FROM stored
UNION ALL
SELECT DISTINCT datasheet_id, keyword, NULL, false, true
FROM known ANTI JOIN stored USING (datasheet_id, keyword)
WHERE is_newest AND keyword IS NOT NULL
