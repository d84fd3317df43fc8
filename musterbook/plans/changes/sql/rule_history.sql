WITH delivered AS (
    SELECT file_name, id, snapshot_id,
           struct_pack(faction_id := if(faction_id = '', 'UN', faction_id), name, cp_cost, cost, description) AS state
    FROM raw_rules
    WHERE id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY file_name, id, snapshot_id)
), states AS (
    SELECT * FROM delivered
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY file_name, id ORDER BY snapshot_id)
)
SELECT file_name, id, snapshot_id AS valid_from,
       lead(snapshot_id) OVER (PARTITION BY file_name, id ORDER BY snapshot_id) AS valid_to, state.*
FROM states
