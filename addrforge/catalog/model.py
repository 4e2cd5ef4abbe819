"""Table metadata model: fields, unique keys, check constraints and foreign keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from graphlib import TopologicalSorter

# Sentinel default for timestamp fields, resolved to the job's run timestamp.
NOW = "now"


@dataclass(frozen=True)
class CheckConstraint:
    """A Spark SQL condition on a field's ``value`` and, optionally, one ``other`` field.

    As with a SQL CHECK, only false is a violation; null passes.
    """

    name: str
    condition: str


@dataclass(frozen=True)
class Field:
    """A column definition. The primary key ``id`` is implicit in every table.

    ``kind`` is text, bool, int, decimal, timestamp or json. For a foreign key, ``target`` is the
    referenced table. Non-nullable foreign keys behave as ON DELETE CASCADE and nullable ones as
    ON DELETE SET NULL.
    """

    name: str
    kind: str = "text"
    nullable: bool = False
    default: str | bool | int | None = None
    width: int | None = None
    precision: int | None = None
    scale: int | None = None
    allowed: tuple[str, ...] | None = None
    rule: CheckConstraint | None = None
    other: str | None = None
    target: str | None = None

    @property
    def cascades(self) -> bool:
        """Whether deleting the parent row cascades to the referencing row."""
        return self.target is not None and not self.nullable


@dataclass(frozen=True)
class UniqueKey:
    """A unique constraint, optionally limited to rows whose ``if_filled`` field is not blank."""

    fields: tuple[str, ...]
    if_filled: str | None = None

    @property
    def name(self) -> str:
        """The comma-separated field names."""
        return ",".join(self.fields)


@dataclass(frozen=True)
class Table:
    """A table schema: its fields and unique keys, excluding the primary key ``id``."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[UniqueKey, ...] = ()

    @property
    def keys(self) -> tuple[UniqueKey, ...]:
        """The primary key and the unique keys."""
        return (UniqueKey(("id",)), *self.unique)

    @property
    def tracks_updates(self) -> bool:
        """Whether the table has an ``updated_at`` column to set when a row changes."""
        return any(field.name == "updated_at" for field in self.fields)

    def only(self, field_names: Iterable[str]) -> Table:
        """Return a copy with only the given fields and the unique keys they fully cover."""
        selected = set(field_names)
        return replace(
            self,
            fields=tuple(field for field in self.fields if field.name in selected),
            unique=tuple(key for key in self.unique if selected.issuperset(key.fields)),
        )


class Catalog:
    """A collection of tables related by foreign keys."""

    def __init__(self, tables: Iterable[Table]):
        self._tables = {table.name: table for table in tables}

    def __iter__(self) -> Iterator[Table]:
        return iter(self._tables.values())

    def __getitem__(self, name: str) -> Table:
        return self._tables[name]

    @property
    def names(self) -> list[str]:
        """The table names."""
        return list(self._tables)

    def only(self, fields_by_table: Mapping[str, Sequence[str]]) -> Catalog:
        """Return a catalog with only the given tables and fields."""
        return Catalog(self[name].only(cols) for name, cols in fields_by_table.items())

    def cascade_levels(self, root_tables: Iterable[str]) -> list[list[str]]:
        """Group the tables that deletes in ``root_tables`` cascade to by level, parents first."""
        parents = {
            t.name: {field.target for field in t.fields if field.cascades} for t in self
        }
        sorter = TopologicalSorter(parents)
        sorter.prepare()
        reached, levels = set(root_tables), []
        while ready := sorter.get_ready():
            level = sorted(name for name in ready if parents.get(name, set()) & reached)
            if level:
                levels.append(level)
            reached.update(level)
            sorter.done(*ready)
        return levels

    def affected_by(self, root_tables: Iterable[str]) -> Catalog:
        """Return ``root_tables`` and the foreign keys their deletes cascade through or nullify."""
        reached = set(root_tables)
        reached.update(*self.cascade_levels(reached))
        fields = {
            t.name: [f.name for f in t.fields if f.target in reached] for t in self
        }
        return self.only(
            {name: cols for name, cols in fields.items() if cols or name in reached}
        )
