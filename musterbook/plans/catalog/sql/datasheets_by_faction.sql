SELECT d.id AS datasheet_id, d.faction_id, f.name AS faction, d.name, d.role,
       row_number() OVER (PARTITION BY d.faction_id ORDER BY d.name NULLS LAST, d.id)::INTEGER AS sort_no
FROM load_datasheets d JOIN load_factions f ON f.id = d.faction_id
