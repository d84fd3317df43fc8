WITH lists AS (SELECT datasheet_id, list(stratagem_id) AS ids FROM load_stratagem_links GROUP BY datasheet_id)
SELECT l.datasheet_id AS leader_id, l.attached_datasheet_id AS attached_id,
       coalesce(len(a.ids), 0) AS leader_stratagems, coalesce(len(b.ids), 0) AS unit_stratagems,
       coalesce(len(list_intersect(a.ids, b.ids)), 0) AS shared,
       len(list_distinct(coalesce(a.ids, []) || coalesce(b.ids, []))) AS combined
FROM load_leader_links l
LEFT JOIN lists a ON a.datasheet_id = l.datasheet_id
LEFT JOIN lists b ON b.datasheet_id = l.attached_datasheet_id
