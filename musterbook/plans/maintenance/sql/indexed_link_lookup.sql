SELECT 'datasheet_id' AS lookup_by, datasheet_id, stratagem_id
FROM load_stratagem_links
WHERE datasheet_id = (SELECT datasheet_id FROM load_stratagem_links GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
UNION ALL
SELECT 'stratagem_id', datasheet_id, stratagem_id
FROM load_stratagem_links
WHERE stratagem_id = (SELECT stratagem_id FROM load_stratagem_links GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
