"""Schema and constraint types shared by loaders, quality gates and audits."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

# The tables or views of one layer, keyed by name.
type Layer = Mapping[str, DataFrame]

STRING = "string"
SMALLINT = "smallint"
INT = "int"
BIGINT = "bigint"
DOUBLE = "double"
MONEY = "decimal(12,2)"
TIME = "timestamp_ntz"
DATE = "date"


@dataclass(frozen=True)
class Field:
    """A column definition.

    `width` is the maximum length in code points. `label` makes comparisons ignore case and accents.
    """

    name: str
    dtype: str
    required: bool = False
    width: int | None = None
    label: bool = False


@dataclass(frozen=True)
class RangeCheck:
    """Requires each of `columns` to be between `low` and `high`, inclusive. Nulls pass."""

    name: str
    columns: tuple[str, ...]
    low: int
    high: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    """Requires non-null values of `column` to exist in the same-named column of table `parent`."""

    name: str
    column: str
    parent: str


@dataclass(frozen=True)
class TableSpec:
    """A table definition. `recency` lists the columns used to pick the latest row per key."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    recency: tuple[str, ...] = ()
    checks: tuple[RangeCheck, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The typed schema as a DDL string."""
        return ", ".join(f"{field.name} {field.dtype}" for field in self.fields)

    @property
    def text_schema(self) -> str:
        """The schema as a DDL string, with every column typed as string."""
        return ", ".join(f"{name} {STRING}" for name in self.columns)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def altered(self, name: str, **changes: object) -> "TableSpec":
        """Return a copy with `changes` applied to the named field."""
        updated = replace(self.field(name), **changes)
        return replace(
            self, fields=tuple(updated if f.name == name else f for f in self.fields)
        )

    def extended(self, *fields: Field) -> "TableSpec":
        """Return a copy with `fields` appended."""
        return replace(self, fields=self.fields + fields)
