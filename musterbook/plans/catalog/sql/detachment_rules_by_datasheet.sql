SELECT l.datasheet_id, 'enhancement' AS kind, r.id AS rule_id, r.name, r.detachment, r.cost
FROM load_enhancement_links l JOIN load_enhancements r ON r.id = l.enhancement_id
UNION ALL
SELECT l.datasheet_id, 'detachment_ability', r.id, r.name, r.detachment, NULL
FROM load_detachment_ability_links l JOIN load_detachment_abilities r ON r.id = l.detachment_ability_id
