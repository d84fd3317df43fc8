SELECT u.id AS datasheet_id, u.name, f.name AS faction, b.name AS source_name,
       coalesce((SELECT list(keyword ORDER BY keyword) FROM load_keywords WHERE datasheet_id = u.id), []) AS keywords,
       coalesce((SELECT list(struct_pack(line, name, m, t, sv, w, ld, oc) ORDER BY line)
                 FROM load_models WHERE datasheet_id = u.id), []) AS models,
       coalesce((SELECT list(struct_pack(line, line_in_wargear, name, a, bs_ws, s, ap, d)
                             ORDER BY line, line_in_wargear)
                 FROM load_wargear WHERE datasheet_id = u.id), []) AS wargear,
       coalesce((SELECT list(struct_pack(line, description, cost) ORDER BY line)
                 FROM load_model_costs WHERE datasheet_id = u.id), []) AS costs
FROM load_datasheets u
LEFT JOIN load_factions f ON f.id = u.faction_id
LEFT JOIN load_sources b ON b.id = u.source_id
