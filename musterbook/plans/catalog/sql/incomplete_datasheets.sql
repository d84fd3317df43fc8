WITH flagged AS (
    SELECT id AS datasheet_id, name,
           source_id IS NULL OR source_id NOT IN (SELECT id FROM load_sources) AS no_source,
           id NOT IN (SELECT c.datasheet_id FROM load_models c) AS no_models,
           id NOT IN (SELECT c.datasheet_id FROM load_keywords c) AS no_keywords,
           id NOT IN (SELECT c.datasheet_id FROM load_wargear c) AS no_wargear,
           id NOT IN (SELECT c.datasheet_id FROM load_unit_composition c) AS no_composition,
           id NOT IN (SELECT c.datasheet_id FROM load_model_costs c) AS no_cost
    FROM load_datasheets
)
SELECT * FROM flagged WHERE no_source OR no_models OR no_keywords OR no_wargear OR no_composition OR no_cost
