"""Dataclasses for declaring table schemas and column constraints."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from graphlib import TopologicalSorter

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

# Foreign key column linking a child table to its parent datasheet.
OWNER = "datasheet_id"

_SPARK_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


class UnknownTableError(LookupError):
    """Raised when no table has the requested name."""

    def __init__(self, name: str):
        super().__init__(f"there is no table named {name!r}")


@dataclass(frozen=True)
class Field:
    """A column definition shared by a source file and its target table.

    Attributes:
        header: Column name in the source file header. The table uses its lower-case form.
        limit: Maximum string length, in code points.
        type: Spark SQL type in the target table.
        required: Whether the column is non-nullable. Key columns are always required.
        parent: Name of the table whose `id` this foreign key references.
        if_blank: Replacement for blank values.
        default: Value used when an appended row omits the column.
        renamed: Newer header for the same column. Takes precedence when a file has both.
        searched: Whether the column is used for lookups despite not being a foreign key.
    """

    header: str
    limit: int | None = None
    type: str = "string"
    required: bool = False
    parent: str | None = None
    if_blank: str | None = None
    default: bool | None = None
    renamed: str | None = None
    searched: bool = False

    @property
    def name(self) -> str:
        return self.header.lower()

    @property
    def parent_file(self) -> str | None:
        return self.parent and f"{self.parent}.csv"

    @property
    def is_indexed(self) -> bool:
        return self.searched or self.parent is not None

    @property
    def is_converted(self) -> bool:
        """Whether loading may change the raw value by casting it, or by filling or nulling a blank ID."""
        is_optional_id = self.parent is not None and not self.required
        return self.type != "string" or self.if_blank is not None or is_optional_id


@dataclass(frozen=True)
class Table:
    """A table in the store, loaded from the export file of the same name."""

    name: str
    key_fields: tuple[Field, ...]
    value_fields: tuple[Field, ...] = ()

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def fields(self) -> tuple[Field, ...]:
        return self.key_fields + self.value_fields

    @property
    def key(self) -> list[str]:
        return [field.name for field in self.key_fields]

    @property
    def values(self) -> list[str]:
        return [field.name for field in self.value_fields]

    @property
    def columns(self) -> list[str]:
        return self.key + self.values

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def indexes(self) -> list[str]:
        return [field.name for field in self.fields if field.is_indexed]

    @property
    def is_child(self) -> bool:
        """Whether this is a child table. Child rows are replaced per datasheet; other tables are upserted by key."""
        return self.key[0] == OWNER

    @property
    def owner(self) -> Field | None:
        """The foreign key from a child row to its parent datasheet."""
        return self.key_fields[0] if self.is_child else None

    @property
    def target(self) -> Field | None:
        """The foreign key a child row must satisfy in addition to its parent datasheet key."""
        other_foreign_keys = [
            field for field in self.foreign_keys if field.name != OWNER
        ]
        return other_foreign_keys[0] if self.is_child and other_foreign_keys else None

    @property
    def lineage(self) -> list[str]:
        """Lineage columns: the snapshot that inserted a row and, for upserts, the latest one that contained it."""
        return ["inserted_in"] if self.is_child else ["inserted_in", "updated_in"]

    @property
    def schema(self) -> StructType:
        """The storage schema. Constraints are persisted as metadata on the declared columns."""
        schema = StructType()
        for field in (*self.fields, Field("date_imported", type="timestamp_ntz")):
            constraints = {
                "in_key": field in self.key_fields,
                "required": field.required,
            }
            if field.limit:
                constraints["max_length"] = field.limit
            if field.parent:
                constraints["refers_to"] = field.parent_file
            schema.add(field.name, _SPARK_TYPES[field.type], metadata=constraints)
        for column in self.lineage:
            schema.add(column, LongType())
        return schema

    def only(self, columns: Collection[str]) -> "Table":
        """Return a copy pruned to the given columns, plus the key and `target` columns that determine its rows."""
        selected_fields = [
            field
            for field in self.value_fields
            if field.name in columns or field == self.target
        ]
        return replace(self, value_fields=tuple(selected_fields))


def dependency_waves(tables: Iterable[Table]) -> list[list[Table]]:
    """Topologically sort tables into levels, so that each table comes after the tables it references."""
    tables_by_name = {table.name: table for table in tables}
    sorter = TopologicalSorter(
        {
            name: {f.parent for f in table.foreign_keys} & tables_by_name.keys()
            for name, table in tables_by_name.items()
        }
    )
    sorter.prepare()
    levels = []
    while ready := sorter.get_ready():
        levels.append(
            [table for name, table in tables_by_name.items() if name in ready]
        )
        sorter.done(*ready)
    return levels
