-- One row per landed row and declared column: its text, and its value after typing and defaults.
WITH landed AS (
    SELECT 'Factions.csv' AS file_name, * FROM raw_factions
    UNION ALL BY NAME SELECT 'Source.csv' AS file_name, * FROM raw_sources
    UNION ALL BY NAME SELECT * REPLACE (coalesce(detachment_id, detachment) AS detachment) FROM raw_rules
        WHERE file_name IN ('Stratagems.csv', 'Abilities.csv', 'Enhancements.csv', 'Detachment_abilities.csv')
    UNION ALL BY NAME SELECT 'Datasheets.csv' AS file_name, * FROM raw_datasheets
    UNION ALL BY NAME SELECT 'Datasheets_abilities.csv' AS file_name, * FROM raw_unit_abilities
    UNION ALL BY NAME SELECT 'Datasheets_keywords.csv' AS file_name, * FROM raw_keywords
    UNION ALL BY NAME SELECT 'Datasheets_models.csv' AS file_name, * FROM raw_models
    UNION ALL BY NAME SELECT 'Datasheets_wargear.csv' AS file_name, * FROM raw_wargear
    UNION ALL BY NAME SELECT * FROM raw_unit_lines
        WHERE file_name SIMILAR TO 'Datasheets_(options|unit_composition|models_cost)[.]csv'
    UNION ALL BY NAME SELECT *, target_id AS stratagem_id, target_id AS enhancement_id,
                             target_id AS detachment_ability_id, target_id AS attached_datasheet_id
        FROM raw_links
        WHERE file_name SIMILAR TO 'Datasheets_(stratagems|enhancements|detachment_abilities|leader)[.]csv'
), unfolded AS (
    SELECT * FROM landed
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (file_name, row_id, snapshot_id))))
)
SELECT *,
       CASE WHEN data_type = 'int'
                THEN try_cast(regexp_extract(text, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER)::VARCHAR
            WHEN data_type = 'date'
                THEN try_strptime(regexp_extract(text, '^(\d\d?\.\d\d?\.\d{4})( |$)', 1), '%d.%m.%Y')::DATE::VARCHAR
            WHEN data_type = 'boolean' THEN (lower(nullif(text, '')) = 'true')::VARCHAR
            WHEN text = '' AND column_name = 'faction_id' THEN 'UN'
            WHEN text = '' AND column_name = 'source_id' THEN '000000012'
            WHEN text = '' AND column_name = 'ability_id' THEN NULL
            ELSE text
       END AS value
FROM unfolded JOIN declared_columns USING (file_name, column_name)
