-- Per file: the number of key columns, then each column as name[:type][(limit)][! if required][>parent].
WITH files(file_name, key_size, declarations) AS (VALUES
    ('Last_update.csv', 1, 'last_update:timestamp_ntz'),
    ('Factions.csv', 1, 'id name(255)! link(500)'),
    ('Source.csv', 1, 'id name(255)! type(100) edition(50) version(50) errata_date:date errata_link(500)'),
    ('Stratagems.csv', 1, 'id faction_id!>Factions name(255)! type(255) cp_cost(50) legend turn(100) '
        || 'phase(100) description detachment(255)'),
    ('Abilities.csv', 1, 'id name(255)! legend faction_id!>Factions description'),
    ('Enhancements.csv', 1, 'id faction_id!>Factions name(255)! legend description cost(50) detachment(255)'),
    ('Detachment_abilities.csv', 1, 'id faction_id!>Factions name(255)! legend description detachment(255)'),
    ('Datasheets.csv', 1, 'id name(255)! faction_id!>Factions source_id!>Source legend role(100) loadout '
        || 'transport virtual:boolean leader_head leader_footer damaged_w(50) damaged_description link(500)'),
    ('Datasheets_abilities.csv', 2, 'datasheet_id line:int ability_id>Abilities model(255) name(255) '
        || 'description type(100) parameter(255)'),
    ('Datasheets_keywords.csv', 2, 'datasheet_id keyword(100) model(255) is_faction_keyword:boolean'),
    ('Datasheets_models.csv', 2, 'datasheet_id line:int name(255) M(50) T(50) Sv(50) inv_sv(50) inv_sv_descr '
        || 'W(50) Ld(50) OC(50) base_size(100) base_size_descr'),
    ('Datasheets_options.csv', 2, 'datasheet_id line:int button(10) description'),
    ('Datasheets_wargear.csv', 3, 'datasheet_id line:int line_in_wargear:int dice(50) name(255) description '
        || 'range(50) type(50) A(50) BS_WS(50) S(50) AP(50) D(50)'),
    ('Datasheets_unit_composition.csv', 2, 'datasheet_id line:int description'),
    ('Datasheets_models_cost.csv', 2, 'datasheet_id line:int description cost(50)'),
    ('Datasheets_stratagems.csv', 2, 'datasheet_id stratagem_id>Stratagems'),
    ('Datasheets_enhancements.csv', 2, 'datasheet_id enhancement_id>Enhancements'),
    ('Datasheets_detachment_abilities.csv', 2, 'datasheet_id detachment_ability_id>Detachment_abilities'),
    ('Datasheets_leader.csv', 2, 'datasheet_id attached_datasheet_id>Datasheets')
), listed AS (
    SELECT file_name, key_size,
           unnest(string_split(declarations, ' ')) AS declaration,
           generate_subscripts(string_split(declarations, ' '), 1)::INTEGER AS ordinal
    FROM files
)
SELECT file_name,
       regexp_extract(declaration, '^\w+') AS header,
       lower(header) AS column_name,
       ordinal,
       coalesce(nullif(regexp_extract(declaration, ':(\w+)', 1), ''), 'string') AS data_type,
       ordinal <= key_size AS in_key,
       in_key OR contains(declaration, '!') AS required,
       if(regexp_matches(header, '(^|_)id$'), 100,
          try_cast(regexp_extract(declaration, '\((\d+)\)', 1) AS INTEGER)) AS max_length,
       if(header = 'datasheet_id', 'Datasheets',
          nullif(regexp_extract(declaration, '>(\w+)', 1), '')) || '.csv' AS refers_to
FROM listed
