SELECT id, name,
       if(faction_id = '', 'UN', faction_id) AS faction_id,
       if(source_id = '', '000000012', source_id) AS source_id,
       legend, role, loadout, transport,
       lower(nullif(virtual, '')) = 'true' AS virtual,
       leader_head, leader_footer, damaged_w, damaged_description, link,
       min(snapshot_id) OVER (PARTITION BY id) AS inserted_in
FROM raw_datasheets
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_id DESC, row_id DESC) = 1
