WITH delivered AS (
    SELECT datasheet_id, snapshot_id, row_id,
           try_cast(regexp_extract(line, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER) AS line,
           struct_pack(ability_id := nullif(ability_id, ''), model, name, description, type, parameter) AS content,
           snapshot_id = (SELECT max(snapshot_id) FROM raw_unit_abilities) AS is_newest
    FROM raw_unit_abilities r
    SEMI JOIN load_datasheets d ON d.id = r.datasheet_id AND d.inserted_in <= r.snapshot_id
), last_two AS (
    SELECT * FROM delivered
    QUALIFY bool_or(is_newest) OVER (PARTITION BY datasheet_id)
        AND snapshot_id = max(snapshot_id) OVER (PARTITION BY datasheet_id, is_newest)
), inserted AS (
    SELECT * FROM last_two n
    WHERE line IS NOT NULL
      AND (content.ability_id IS NULL
           OR EXISTS (SELECT 1 FROM load_abilities p
                      WHERE p.id = n.content.ability_id AND p.inserted_in <= n.snapshot_id))
    QUALIFY row_id = max(row_id) OVER (PARTITION BY datasheet_id, line, snapshot_id)
), paired AS (
    SELECT datasheet_id, line,
           any_value(content) FILTER (NOT is_newest) AS earlier, any_value(content) FILTER (is_newest) AS later
    FROM inserted
    GROUP BY ALL
)
SELECT datasheet_id, line,
       CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'modified' END AS change_type,
       earlier.ability_id AS old_ability_id, later.ability_id AS new_ability_id,
       earlier.name AS old_name, later.name AS new_name
FROM paired
WHERE earlier IS DISTINCT FROM later
