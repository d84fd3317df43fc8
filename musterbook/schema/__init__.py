"""Table definitions for the catalog. All loads, validations and reports are driven by these definitions."""

from musterbook.schema.model import (
    OWNER,
    Field,
    Table,
    UnknownTableError,
    dependency_waves,
)
from musterbook.schema.tables import (
    CHILD_TABLES,
    DATA_TABLES,
    FILE_NAMES,
    LINK_TABLES,
    PARENT_TABLES,
    RULE_TABLES,
    TABLES,
    UNIVERSAL_FACTION,
    VERSION_HISTORY,
    table_named,
)

__all__ = [
    "CHILD_TABLES",
    "DATA_TABLES",
    "FILE_NAMES",
    "LINK_TABLES",
    "OWNER",
    "PARENT_TABLES",
    "RULE_TABLES",
    "TABLES",
    "UNIVERSAL_FACTION",
    "VERSION_HISTORY",
    "Field",
    "Table",
    "UnknownTableError",
    "dependency_waves",
    "table_named",
]
