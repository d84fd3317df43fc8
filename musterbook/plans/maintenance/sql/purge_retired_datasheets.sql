WITH stored(file_name, datasheet_ids) AS (
    SELECT 'Datasheets.csv', [id] FROM load_datasheets
    UNION ALL SELECT 'Datasheets_abilities.csv', [datasheet_id] FROM load_unit_abilities
    UNION ALL SELECT 'Datasheets_keywords.csv', [datasheet_id] FROM load_keywords
    UNION ALL SELECT 'Datasheets_models.csv', [datasheet_id] FROM load_models
    UNION ALL SELECT 'Datasheets_options.csv', [datasheet_id] FROM load_options
    UNION ALL SELECT 'Datasheets_wargear.csv', [datasheet_id] FROM load_wargear
    UNION ALL SELECT 'Datasheets_unit_composition.csv', [datasheet_id] FROM load_unit_composition
    UNION ALL SELECT 'Datasheets_models_cost.csv', [datasheet_id] FROM load_model_costs
    UNION ALL SELECT 'Datasheets_stratagems.csv', [datasheet_id] FROM load_stratagem_links
    UNION ALL SELECT 'Datasheets_enhancements.csv', [datasheet_id] FROM load_enhancement_links
    UNION ALL SELECT 'Datasheets_detachment_abilities.csv', [datasheet_id] FROM load_detachment_ability_links
    UNION ALL SELECT 'Datasheets_leader.csv', [datasheet_id, attached_datasheet_id] FROM load_leader_links
), marked AS (
    SELECT *, list_has_any(datasheet_ids,
                           (SELECT list(id) FROM retired_rows WHERE file_name = 'Datasheets.csv')) AS retired
    FROM stored
)
SELECT file_name, count(datasheet_ids) AS rows_before, count(*) FILTER (retired) AS rows_deleted,
       rows_before - rows_deleted AS rows_after
FROM declared_files LEFT JOIN marked USING (file_name)
WHERE starts_with(file_name, 'Datasheets')
GROUP BY file_name
