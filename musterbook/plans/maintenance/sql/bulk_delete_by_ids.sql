WITH marked AS (
    SELECT *, stratagem_id IN (SELECT id FROM retired_rows WHERE file_name = 'Stratagems.csv') AS withdrawn
    FROM load_stratagem_links
)
SELECT datasheet_id, stratagem_id, (SELECT count(*) FROM marked WHERE withdrawn) AS rows_deleted
FROM marked
WHERE NOT withdrawn
