SELECT count(*) AS orphaned_datasheets
FROM load_datasheets d ANTI JOIN load_factions f ON f.id = d.faction_id
