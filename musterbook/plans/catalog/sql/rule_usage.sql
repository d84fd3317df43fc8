WITH rules AS (
    SELECT 'Stratagems.csv' AS file_name, id, name, faction_id FROM load_stratagems
    UNION ALL SELECT 'Abilities.csv', id, name, faction_id FROM load_abilities
    UNION ALL SELECT 'Enhancements.csv', id, name, faction_id FROM load_enhancements
    UNION ALL SELECT 'Detachment_abilities.csv', id, name, faction_id FROM load_detachment_abilities
), uses(file_name, id, datasheet_id) AS (
    SELECT 'Stratagems.csv', stratagem_id, datasheet_id FROM load_stratagem_links
    UNION SELECT 'Abilities.csv', ability_id, datasheet_id FROM load_unit_abilities
    UNION SELECT 'Enhancements.csv', enhancement_id, datasheet_id FROM load_enhancement_links
    UNION SELECT 'Detachment_abilities.csv', detachment_ability_id, datasheet_id FROM load_detachment_ability_links
)
SELECT r.file_name, r.id, r.name, count(d.id) AS datasheets, count(DISTINCT d.faction_id) AS factions,
       count(*) FILTER (d.faction_id <> r.faction_id AND r.faction_id <> 'UN') AS foreign_datasheets
FROM rules r
LEFT JOIN uses u ON u.file_name = r.file_name AND u.id = r.id
LEFT JOIN load_datasheets d ON d.id = u.datasheet_id
GROUP BY ALL
