SELECT w.datasheet_id,
       row_number() OVER (PARTITION BY w.datasheet_id ORDER BY w.line, w.line_in_wargear)::INTEGER AS sort_no,
       u.name AS unit, w.name, w.range, w.type, w.a, w.bs_ws, w.s, w.ap, w.d
FROM load_wargear w JOIN load_datasheets u ON u.id = w.datasheet_id
