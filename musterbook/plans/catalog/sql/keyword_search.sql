WITH folded AS (
    SELECT datasheet_id,
           list(translate(trim(keyword, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS words
    FROM load_keywords
    GROUP BY datasheet_id
)
SELECT datasheet_id, name, faction_id, len(words) AS keyword_count
FROM folded JOIN load_datasheets ON id = datasheet_id
WHERE list_has_all(words, ['footborne', 'officer']) AND NOT list_contains(words, 'veteran')
