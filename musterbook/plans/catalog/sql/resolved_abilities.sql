SELECT l.datasheet_id, l.line, l.ability_id,
       if(coalesce(l.name, '') = '' AND a.id IS NOT NULL, a.name, l.name) AS name,
       if(coalesce(l.description, '') = '' AND a.id IS NOT NULL, a.description, l.description) AS description,
       l.type, l.parameter
FROM load_unit_abilities l LEFT JOIN load_abilities a ON a.id = l.ability_id
