"""Load rows into a relational database table from the executors.

Spark's JDBC writer only issues plain inserts, which fail on the first conflict and whenever a task
is rerun. Instead, each task opens a Python DB-API connection and runs the dialect's insert-or-ignore
statement, committing each batch. This leaves unique indexes, collation and column types to the
database, avoids reading the existing keys, and makes retries idempotent.

The result is the same as inserting the rows one by one in export order. Rows that are likely to conflict
share a connection, up to a limit per round. The remaining rows of a hot key are dry-run (inserted and
rolled back) across all connections, and only those the database would still accept enter the next round.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from itertools import batched, chain
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.columns import ROW_ORDER, col, data_columns, select_columns, text_col
from vitrine.operators.ordering import get_order_column
from vitrine.operators.projection import union_tables, text_schema
from vitrine.parallel import pickle_module_by_value
from vitrine.sinks.keyed import CountedRows, KeyedTable
from vitrine.storage import ScratchSpace, materialize

pickle_module_by_value(__name__)

ConnectionFactory = Callable[[], Any]

BATCH_SIZE = 1000
DEFAULT_CONNECTIONS = 8

# Maximum rows per key sent through a single connection in one round.
ROWS_PER_KEY = 1000

_INSERTED = "inserted"
_EVENT_SCHEMA = "connection long, batch long, kind string, message string, n long"


class Dialect(NamedTuple):
    insert: str
    placeholder: str
    quote: str
    warnings_query: str | None = None

    def names(self, names: Sequence[str], separator: str = ", ") -> str:
        return separator.join(
            self.quote + n.replace(self.quote, 2 * self.quote) + self.quote
            for n in names
        )

    def placeholders(self, count: int) -> str:
        return ", ".join([self.placeholder] * count)


DIALECTS = {
    "mysql": Dialect(
        "INSERT IGNORE INTO {} ({}) VALUES ({})", "%s", "`", "SHOW WARNINGS"
    ),
    "postgresql": Dialect(
        "INSERT INTO {} ({}) VALUES ({}) ON CONFLICT DO NOTHING", "%s", '"'
    ),
    "sqlite": Dialect("INSERT OR IGNORE INTO {} ({}) VALUES ({})", "?", '"'),
}


class DatabaseTable(KeyedTable):
    """An existing database table with a unique index on `key`.

    After a load, `warnings` holds every database warning, with its `connection` and `batch`.

    Args:
        connect: opens a DB-API connection. It is called inside tasks, so it must be picklable.
        batch_size: rows per transaction. A failing batch is rolled back and fails the job.
        connections: maximum number of tasks connected to the database concurrently.
    """

    def __init__(
        self,
        connect: ConnectionFactory,
        name: str,
        key: str,
        dialect: str = "mysql",
        batch_size: int = BATCH_SIZE,
        connections: int = DEFAULT_CONNECTIONS,
    ):
        if batch_size < 1 or connections < 1:
            raise ValueError(
                "The batch size and the number of connections must be positive"
            )
        self.connect = connect
        self.name = name
        self.keys = [key]
        self.dialect = DIALECTS[dialect]
        self.batch_size = batch_size
        self.connections = connections
        self._table = self.dialect.names(name.split("."), ".")
        self.warnings: DataFrame | None = None

    def columns(self) -> list[str]:
        with closing(self.connect()) as connection, closing(
            connection.cursor()
        ) as cursor:
            cursor.execute(f"SELECT * FROM {self._table} WHERE 1 = 0")
            return [column[0] for column in cursor.description]

    def _likely_conflict(self) -> Column:
        """Normalize the key by removing differences that collations and numeric types ignore: case, padding and zeros.

        Rows with the same normalized key go through one connection in export order, so the first one wins.
        """
        return F.regexp_replace(F.lower(text_col(self.keys[0])), r"[\s0.+]", "")

    def _worth_offering(self, incoming: CountedRows) -> DataFrame:
        """Skip deduplication, because the database may reject a key's first row and accept a later one."""
        return incoming.rows

    def _statement(self, template: str, names: Sequence[str]) -> str:
        return template.format(
            self._table,
            self.dialect.names(names),
            self.dialect.placeholders(len(names)),
        )

    def _insert_absent(self, candidates_df: DataFrame) -> tuple[int, dict[str, int]]:
        row_number = F.row_number().over(
            Window.partitionBy(self._likely_conflict()).orderBy(
                get_order_column(candidates_df)
            )
        )
        pending_df, event_dfs = candidates_df, []
        with ScratchSpace(candidates_df.sparkSession, "database-load") as scratch:
            while True:
                round_df = scratch.save(
                    pending_df.withColumn("_turn", row_number).filter(
                        F.col("_turn") <= ROWS_PER_KEY
                    )
                )
                event_dfs.append(
                    materialize(
                        self._inserted(round_df.drop("_turn")), "database-events"
                    )
                )
                if round_df.filter(F.col("_turn") == ROWS_PER_KEY).isEmpty():
                    break
                pending_df = scratch.save(
                    self._still_acceptable(pending_df.join(round_df, ROW_ORDER, "anti"))
                )

        events_df = union_tables(event_dfs)
        self.warnings = events_df.filter(F.col("kind") != _INSERTED).drop("n")
        totals = events_df.groupBy("kind").agg(F.min("message"), F.sum("n")).collect()
        inserted_count = sum(n for kind, _, n in totals if kind == _INSERTED)
        return inserted_count, {
            f"{kind}: {message}": n for kind, message, n in totals if kind != _INSERTED
        }

    def _inserted(self, rows: DataFrame) -> DataFrame:
        """Return per-batch insert counts and warnings. Evaluating the result inserts and commits the rows."""
        names = data_columns(rows)
        connect = self.connect
        batch_size = self.batch_size
        statement = self._statement(self.dialect.insert, names)
        warnings_query = self.dialect.warnings_query

        def insert_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as connection:
                for batch_number, values in enumerate(
                    _iter_row_batches(batches, batch_size), 1
                ):
                    batch_info = {
                        "connection": TaskContext.get().partitionId(),
                        "batch": batch_number,
                    }
                    events = _commit_batch(
                        connection, statement, values, warnings_query
                    )
                    yield pa.RecordBatch.from_pylist(
                        [batch_info | event for event in events]
                    )

        partitioned_df = rows.repartition(self.connections, self._likely_conflict())
        return select_columns(
            partitioned_df.sortWithinPartitions(ROW_ORDER), names
        ).mapInArrow(insert_partition, _EVENT_SCHEMA)

    def _still_acceptable(self, rows: DataFrame) -> DataFrame:
        """Return the rows that pass a dry-run insert. The table is append-only, so the rest will never be accepted."""
        names = data_columns(rows)
        connect = self.connect
        batch_size = self.batch_size
        statement = self._statement(self.dialect.insert, names)

        def filter_insertable(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as connection:
                chunks = (
                    batch.slice(offset, batch_size)
                    for batch in batches
                    for offset in range(0, len(batch), batch_size)
                )
                for chunk in chunks:
                    if _would_insert(
                        connection,
                        statement,
                        values := _batch_to_rows(chunk.select(names)),
                    ):
                        yield chunk.filter(
                            [
                                _would_insert(connection, statement, [row])
                                for row in values
                            ]
                        )

        return rows.repartition(self.connections, ROW_ORDER).mapInArrow(
            filter_insertable, rows.schema
        )

    def _refusals(self, rows: DataFrame, stamp: str) -> DataFrame:
        """Dry-run a plain insert of each row and return its `stamp` with the database error, if any, as `refusal`."""
        connect = self.connect
        statement = self._statement("INSERT INTO {} ({}) VALUES ({})", rows.columns)

        def get_insert_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as connection:
                for batch in batches:
                    errors = [
                        _refusal(connection, statement, row)
                        for row in _batch_to_rows(batch)
                    ]
                    yield batch.select([stamp]).append_column(
                        "refusal", _to_string_array(errors)
                    )

        schema = rows.select(
            col(stamp), F.lit(None).cast("string").alias("refusal")
        ).schema
        return materialize(
            rows.repartition(self.connections, col(stamp)).mapInArrow(
                get_insert_errors, schema
            ),
            "refusals",
        )

    def fetch(self, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Fetch the rows that match these keys under the database's comparison rules, with values as strings."""
        connect = self.connect
        dialect = self.dialect
        batch_size = self.batch_size
        query = f"SELECT {dialect.names(columns)} FROM {self._table} WHERE {dialect.names(self.keys)} IN "

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as connection, closing(
                connection.cursor()
            ) as cursor:
                for rows in _iter_row_batches(batches, batch_size):
                    cursor.execute(
                        f"{query}({dialect.placeholders(len(rows))})",
                        [row[0] for row in rows],
                    )
                    if matches := cursor.fetchall():
                        yield pa.record_batch(
                            [_to_string_array(values) for values in zip(*matches)],
                            list(columns),
                        )

        lookup_keys_df = (
            select_columns(keys, self.keys)
            .distinct()
            .repartition(self.connections, self._likely_conflict())
        )
        return lookup_keys_df.mapInArrow(
            fetch_partition, text_schema(columns)
        ).distinct()

    def reconcile(self, incoming_df: DataFrame, stamp: str) -> DataFrame:
        """Compare incoming rows with stored rows, for databases that silently coerce values or skip rows.

        `stamp` names a table column that identifies an incoming row. Returns that column, the key,
        an `outcome` of `stored`, `coerced` or `skipped`, and a `warning` for the last two. For a skipped
        row, the warning is the database's own error, naming a constraint that the row currently violates.
        """
        [key], target_columns = self.keys, self.columns()
        names = [name for name in data_columns(incoming_df) if name in target_columns]
        fetched_df = self.fetch(incoming_df, names)
        row_id = col(stamp).cast(incoming_df.schema[stamp].dataType)
        stored_df = materialize(
            fetched_df.select(row_id, F.struct("*").alias("_stored")), "stored-rows"
        )
        errors_df = self._refusals(
            select_columns(
                incoming_df.filter(col(key).isNotNull()).join(stored_df, stamp, "anti"),
                names,
            ),
            stamp,
        )
        stored_row = F.col("_stored")
        diff_messages = [
            F.when(
                ~stored_row[name].eqNullSafe(text_col(name)),
                F.format_string(
                    "%s '%s' was stored as '%s'",
                    F.lit(name),
                    text_col(name),
                    stored_row[name],
                ),
            )
            for name in names
        ]
        coercions = F.nullif(F.concat_ws("; ", *diff_messages), F.lit(""))
        outcome = (
            F.when(stored_row.isNull(), "skipped")
            .when(coercions.isNull(), "stored")
            .otherwise("coerced")
        )
        skip_reason = F.when(col(key).isNull(), f"{key} is missing").otherwise(
            F.coalesce("_refusal", F.lit("not loaded"))
        )
        warning = F.when(stored_row.isNull(), skip_reason).otherwise(coercions)
        joined_df = incoming_df.join(stored_df, stamp, "left").join(
            errors_df.toDF(stamp, "_refusal"), stamp, "left"
        )
        return joined_df.select(
            col(stamp), col(key), outcome.alias("outcome"), warning.alias("warning")
        )


def _to_string_array(values: Sequence[object]) -> pa.Array:
    return pa.array(
        [None if value is None else str(value) for value in values], pa.string()
    )


def _batch_to_rows(batch: pa.RecordBatch) -> list[tuple]:
    """Convert an Arrow batch to row tuples, replacing NaN with null for database compatibility."""
    return list(
        zip(
            *(
                [None if value != value else value for value in column.to_pylist()]
                for column in batch.columns
            )
        )
    )


def _iter_row_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[list[tuple]]:
    return map(list, batched(chain.from_iterable(map(_batch_to_rows, batches)), size))


def _commit_batch(
    connection: Any, statement: str, rows: list[tuple], warnings_query: str | None
) -> list[dict]:
    """Insert and commit one batch. Return an event with the inserted row count, plus one per warning."""
    with closing(connection.cursor()) as cursor:
        try:
            cursor.executemany(statement, rows)
            events = [{"kind": _INSERTED, "message": "", "n": cursor.rowcount}]
            if warnings_query:
                cursor.execute(warnings_query)
                for level, code, message in cursor.fetchall():
                    events.append(
                        {"kind": f"{level} {code}", "message": message, "n": 1}
                    )
            connection.commit()
        except Exception:
            connection.rollback()
            raise
    return events


def _would_insert(connection: Any, statement: str, rows: list[tuple]) -> bool:
    with closing(connection.cursor()) as cursor:
        try:
            cursor.executemany(statement, rows)
            return cursor.rowcount != 0
        finally:
            connection.rollback()


def _refusal(connection: Any, statement: str, row: tuple) -> str | None:
    try:
        _would_insert(connection, statement, [row])
    except (connection.IntegrityError, connection.DataError) as error:
        return str(error)
    return None
