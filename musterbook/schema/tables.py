"""Schemas for the 19 export files: column names, types, length limits, primary keys and foreign keys."""

from dataclasses import replace

from musterbook.schema.model import OWNER, Field, Table, UnknownTableError

# The publisher leaves these foreign keys blank for content shared by all factions or with no source book.
UNIVERSAL_FACTION = "UN"
DEFAULT_SOURCE = "000000012"


def _foreign_key(parent: str, header: str, **field_options) -> Field:
    return Field(header, 100, parent=parent, **field_options)


def _table(name: str, key_fields: list[Field], *value_fields: Field) -> Table:
    return Table(
        name, tuple(replace(field, required=True) for field in key_fields), value_fields
    )


_ID = Field("id", 100)
_NAME = Field("name", 255, required=True)
_LEGEND = Field("legend")
_DESCRIPTION = Field("description")
_DETACHMENT = Field("detachment", 255, renamed="detachment_id")
_FACTION = _foreign_key(
    "Factions", "faction_id", required=True, if_blank=UNIVERSAL_FACTION
)
_DATASHEET = _foreign_key("Datasheets", OWNER)
_LINE = Field("line", type="int")

VERSION_HISTORY = _table("Last_update", [Field("last_update", type="timestamp_ntz")])

RULE_TABLES = (
    _table(
        "Stratagems",
        [_ID],
        _FACTION,
        _NAME,
        Field("type", 255),
        Field("cp_cost", 50),
        _LEGEND,
        Field("turn", 100),
        Field("phase", 100),
        _DESCRIPTION,
        _DETACHMENT,
    ),
    _table("Abilities", [_ID], _NAME, _LEGEND, _FACTION, _DESCRIPTION),
    _table(
        "Enhancements",
        [_ID],
        _FACTION,
        _NAME,
        _LEGEND,
        _DESCRIPTION,
        Field("cost", 50),
        _DETACHMENT,
    ),
    _table(
        "Detachment_abilities",
        [_ID],
        _FACTION,
        _NAME,
        _LEGEND,
        _DESCRIPTION,
        _DETACHMENT,
    ),
)

PARENT_TABLES = (
    _table("Factions", [_ID], _NAME, Field("link", 500)),
    _table(
        "Source",
        [_ID],
        _NAME,
        Field("type", 100),
        Field("edition", 50),
        Field("version", 50),
        Field("errata_date", type="date", searched=True),
        Field("errata_link", 500),
    ),
    *RULE_TABLES,
    _table(
        "Datasheets",
        [_ID],
        _NAME,
        _FACTION,
        _foreign_key("Source", "source_id", required=True, if_blank=DEFAULT_SOURCE),
        _LEGEND,
        Field("role", 100),
        Field("loadout"),
        Field("transport"),
        Field("virtual", type="boolean", default=False),
        Field("leader_head"),
        Field("leader_footer"),
        Field("damaged_w", 50),
        Field("damaged_description"),
        Field("link", 500),
    ),
)

LINK_TABLES = (
    _table(
        "Datasheets_stratagems",
        [_DATASHEET, _foreign_key("Stratagems", "stratagem_id")],
    ),
    _table(
        "Datasheets_enhancements",
        [_DATASHEET, _foreign_key("Enhancements", "enhancement_id")],
    ),
    _table(
        "Datasheets_detachment_abilities",
        [_DATASHEET, _foreign_key("Detachment_abilities", "detachment_ability_id")],
    ),
    _table(
        "Datasheets_leader",
        [
            _foreign_key("Datasheets", OWNER, renamed="leader_id"),
            _foreign_key("Datasheets", "attached_datasheet_id", renamed="attached_id"),
        ],
    ),
)

CHILD_TABLES = (
    _table(
        "Datasheets_abilities",
        [_DATASHEET, _LINE],
        _foreign_key("Abilities", "ability_id"),
        Field("model", 255),
        Field("name", 255),
        _DESCRIPTION,
        Field("type", 100),
        Field("parameter", 255),
    ),
    _table(
        "Datasheets_keywords",
        [_DATASHEET, Field("keyword", 100)],
        Field("model", 255),
        Field("is_faction_keyword", type="boolean", default=False),
    ),
    _table(
        "Datasheets_models",
        [_DATASHEET, _LINE],
        Field("name", 255),
        Field("M", 50),
        Field("T", 50),
        Field("Sv", 50),
        Field("inv_sv", 50),
        Field("inv_sv_descr"),
        Field("W", 50),
        Field("Ld", 50),
        Field("OC", 50),
        Field("base_size", 100),
        Field("base_size_descr"),
    ),
    _table(
        "Datasheets_options", [_DATASHEET, _LINE], Field("button", 10), _DESCRIPTION
    ),
    _table(
        "Datasheets_wargear",
        [_DATASHEET, _LINE, Field("line_in_wargear", type="int")],
        Field("dice", 50),
        Field("name", 255),
        _DESCRIPTION,
        Field("range", 50),
        Field("type", 50),
        Field("A", 50),
        Field("BS_WS", 50),
        Field("S", 50),
        Field("AP", 50),
        Field("D", 50),
    ),
    _table("Datasheets_unit_composition", [_DATASHEET, _LINE], _DESCRIPTION),
    _table(
        "Datasheets_models_cost", [_DATASHEET, _LINE], _DESCRIPTION, Field("cost", 50)
    ),
    *LINK_TABLES,
)

DATA_TABLES = PARENT_TABLES + CHILD_TABLES
TABLES = (VERSION_HISTORY, *DATA_TABLES)
FILE_NAMES = [table.file_name for table in TABLES]


def table_named(name: str) -> Table:
    """Look up a declared table by name. The lookup is case-insensitive, as in SQL."""
    for table in TABLES:
        if table.name.lower() == name.lower():
            return table
    raise UnknownTableError(name)
