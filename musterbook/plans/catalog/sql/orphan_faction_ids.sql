SELECT DISTINCT faction_id FROM load_datasheets WHERE faction_id <> ALL (SELECT id FROM load_factions)
