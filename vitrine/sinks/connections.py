"""Where a database is, and how tasks connect to it."""

from __future__ import annotations

import importlib
from dataclasses import dataclass, field
from functools import partial

from vitrine.sinks.database import ConnectionFactory

# The DB-API module for each server dialect, and its keyword for the database name. The module must
# be installed wherever tasks run.
_DRIVERS = {"mysql": ("pymysql", "database"), "postgresql": ("psycopg", "dbname")}

# SQLite admits one writer at a time; the others wait this long for their turn.
_SQLITE_TIMEOUT_SECONDS = 600


@dataclass(frozen=True)
class Credentials:
    user: str
    password: str = field(repr=False)


@dataclass(frozen=True)
class DatabaseAddress:
    """For SQLite, `name` is the path of a file that all executors can reach."""

    dialect: str
    name: str
    host: str | None = None
    port: int | str | None = None

    def connector(self, credentials: Credentials | None = None) -> ConnectionFactory:
        """A picklable function that opens a new connection."""
        if self.dialect == "sqlite":
            return partial(
                importlib.import_module("sqlite3").connect,
                self.name,
                timeout=_SQLITE_TIMEOUT_SECONDS,
            )
        if credentials is None:
            raise ValueError(f"Writing to the database {self.name} needs credentials")
        module, name_keyword = _DRIVERS[self.dialect]
        return partial(
            importlib.import_module(module).connect,
            host=self.host,
            port=int(self.port),
            user=credentials.user,
            password=credentials.password,
            **{name_keyword: self.name},
        )
