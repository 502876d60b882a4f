"""How databases spell what the SQL sinks need: names, marks and upserts."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Dialect:
    """``quote`` encloses names and ``mark`` stands for a value.  ``on_conflict``
    follows an insert whose key may be there already: ``{keys}`` are the key
    columns, ``{sets}`` the assignments, each spelled as in ``assign``."""

    quote: str
    mark: str
    on_conflict: str
    assign: str
    #: Indexes are part of CREATE TABLE where there is no CREATE INDEX IF NOT EXISTS.
    index_in_table: bool = False

    def name(self, name: str) -> str:
        return self.quote + name.replace(self.quote, self.quote * 2) + self.quote

    def names(self, names: list[str]) -> str:
        return ", ".join(map(self.name, names))

    def insert(self, table: str, columns: list[str]) -> str:
        marks = ", ".join([self.mark] * len(columns))
        return f"INSERT INTO {self.name(table)} ({self.names(columns)}) VALUES ({marks})"

    def upsert(self, table: str, keys: list[str], values: list[str]) -> str:
        """One row: insert it, or give the row of its key new values."""
        sets = ", ".join(self.assign.format(self.name(v)) for v in values)
        return f"{self.insert(table, [*keys, *values])} {self.on_conflict.format(keys=self.names(keys), sets=sets)}"


SQLITE = Dialect('"', "?", "ON CONFLICT ({keys}) DO UPDATE SET {sets}", "{0} = excluded.{0}")
POSTGRES = Dialect('"', "%s", "ON CONFLICT ({keys}) DO UPDATE SET {sets}", "{0} = excluded.{0}")
MYSQL = Dialect("`", "%s", "ON DUPLICATE KEY UPDATE {sets}", "{0} = VALUES({0})", index_in_table=True)
