WITH RECURSIVE ties(a, b) AS (
    SELECT datasheet_id, attached_datasheet_id FROM load_leader_links
    UNION SELECT attached_datasheet_id, datasheet_id FROM load_leader_links
), connected(datasheet_id, other_id) AS (
    SELECT id, id FROM load_datasheets
    UNION SELECT datasheet_id, b FROM connected JOIN ties ON a = other_id
)
SELECT datasheet_id, min(other_id) AS group_id, count(*) AS group_size FROM connected GROUP BY datasheet_id
