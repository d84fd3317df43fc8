SELECT 'Last_update' AS table_name, count(*) AS row_count FROM load_version_history
UNION ALL SELECT 'Factions', count(*) FROM load_factions
UNION ALL SELECT 'Source', count(*) FROM load_sources
UNION ALL SELECT 'Stratagems', count(*) FROM load_stratagems
UNION ALL SELECT 'Abilities', count(*) FROM load_abilities
UNION ALL SELECT 'Enhancements', count(*) FROM load_enhancements
UNION ALL SELECT 'Detachment_abilities', count(*) FROM load_detachment_abilities
UNION ALL SELECT 'Datasheets', count(*) FROM load_datasheets
UNION ALL SELECT 'Datasheets_abilities', count(*) FROM load_unit_abilities
UNION ALL SELECT 'Datasheets_keywords', count(*) FROM load_keywords
UNION ALL SELECT 'Datasheets_models', count(*) FROM load_models
UNION ALL SELECT 'Datasheets_options', count(*) FROM load_options
UNION ALL SELECT 'Datasheets_wargear', count(*) FROM load_wargear
UNION ALL SELECT 'Datasheets_unit_composition', count(*) FROM load_unit_composition
UNION ALL SELECT 'Datasheets_models_cost', count(*) FROM load_model_costs
UNION ALL SELECT 'Datasheets_stratagems', count(*) FROM load_stratagem_links
UNION ALL SELECT 'Datasheets_enhancements', count(*) FROM load_enhancement_links
UNION ALL SELECT 'Datasheets_detachment_abilities', count(*) FROM load_detachment_ability_links
UNION ALL SELECT 'Datasheets_leader', count(*) FROM load_leader_links
