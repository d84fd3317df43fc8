SELECT f.id AS faction_id, f.name AS faction,
       (SELECT count(*) FROM load_datasheets x WHERE x.faction_id = f.id) AS datasheets,
       (SELECT count(*) FROM load_datasheets x WHERE x.faction_id = f.id AND virtual) AS virtual_datasheets,
       (SELECT count(DISTINCT source_id) FROM load_datasheets x WHERE x.faction_id = f.id) AS sources,
       (SELECT count(*) FROM load_stratagems x WHERE x.faction_id = f.id) AS stratagems,
       (SELECT count(*) FROM load_abilities x WHERE x.faction_id = f.id) AS abilities,
       (SELECT count(*) FROM load_enhancements x WHERE x.faction_id = f.id) AS enhancements,
       (SELECT count(*) FROM load_detachment_abilities x WHERE x.faction_id = f.id) AS detachment_abilities
FROM load_factions f
