SELECT l.datasheet_id, l.stratagem_id, s.name, s.type, s.cp_cost, s.phase
FROM load_stratagem_links l JOIN load_stratagems s ON s.id = l.stratagem_id
