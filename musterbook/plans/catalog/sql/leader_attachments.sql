SELECT a.id AS leader_id, b.id AS attached_id, a.name AS leader, b.name AS can_attach_to
FROM load_leader_links l
JOIN load_datasheets a ON a.id = l.datasheet_id
JOIN load_datasheets b ON b.id = l.attached_datasheet_id
