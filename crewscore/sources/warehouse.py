"""A folder of Parquet tables whose writes become visible only when committed.

Each load writes its rows into partitions ``load_id=<load>/attempt=<uuid>`` of
the tables it touches, its calls also by the month of the call, then appends one commit record naming the load, the
attempt and the tables.  Readers see only committed attempts, so

* a load that fails half way leaves nothing visible, and its retry writes a new
  attempt instead of deleting the old files;
* a retried streaming micro-batch whose load is already committed is skipped,
  which makes ``foreachBatch`` output exactly-once;
* a snapshot table (such as the stored score) is replaced as a whole by
  committing a new version; readers switch from one complete version to the next.

Commits are numbered, and the highest number is the newest version.  Readers join
the commit log to the tables' partition columns, so Spark prunes uncommitted
attempts at run time and the log never passes through its driver.  One writer at
a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crewscore import schemas
from crewscore.functions.dates import month_start

PARTITIONS = ("load_id", "attempt")
MONTH = "call_month"

COMMITS = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("number", T.LongType()),
    T.StructField("basis", T.StringType()),
])

LOAD_REPORT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("data_lines", T.LongType()),
    T.StructField("accepted", T.LongType()),
    T.StructField("skipped", T.LongType()),
    T.StructField("quarantined", T.LongType()),
])

# Exposure calls that a load adds to a person's month, on top of the stored score.
SCORE_CHANGES = T.StructType(schemas.TRAUMA_SCORE.fields[:5])

# People's exposures per category over the trailing window, and who newly reached the threshold.
ALERT_TOTALS = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("total_exposures", T.LongType()),
])
ALERTS = T.StructType([*ALERT_TOTALS.fields[:3], T.StructField("previous_total", T.LongType()), ALERT_TOTALS.fields[3]])

# Which landed line each accepted call came from.
CALL_ORIGINS = T.StructType([T.StructField("call_id", T.LongType()), *schemas.EXTRACT_LINES.fields[:3]])

# Appended tables keep every committed load; snapshot tables show the latest one.
APPEND_TABLES = {
    "staff": schemas.STAFF,
    "calls": schemas.CALLS,
    "staff_quarantine": schemas.QUARANTINE,
    "calls_quarantine": schemas.QUARANTINE,
    "load_report": LOAD_REPORT,
    "score_changes": SCORE_CHANGES,
    "call_origins": CALL_ORIGINS,
    "exposure_alerts": ALERTS,
}
SNAPSHOT_TABLES = {
    "trauma_score": schemas.TRAUMA_SCORE,
    "alert_totals": ALERT_TOTALS,
}


def new_attempt() -> str:
    return uuid.uuid4().hex


class Warehouse:
    """The service's stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str,
                 append_tables: Mapping[str, T.StructType] | None = None,
                 snapshot_tables: Mapping[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.append_tables = dict(append_tables or APPEND_TABLES)
        self.snapshot_tables = dict(snapshot_tables or SNAPSHOT_TABLES)

    # layout
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema(self, name: str) -> T.StructType:
        if name in self.append_tables:
            return self.append_tables[name]
        if name in self.snapshot_tables:
            return self.snapshot_tables[name]
        raise KeyError(f"unknown table {name}")

    @staticmethod
    def _month(name: str) -> list[str]:
        """The partition by month, which only the calls have."""
        return [MONTH] if name == "calls" else []

    def _stored_schema(self, name: str) -> T.StructType:
        month = [T.StructField(column, T.DateType()) for column in self._month(name)]
        return T.StructType(self.schema(name).fields
                            + [T.StructField(p, T.StringType()) for p in PARTITIONS] + month)

    # setup
    def _exists(self, path: str, schema: T.StructType, fmt: str) -> bool:
        try:
            self.spark.read.schema(schema).format(fmt).load(path)
            return True
        except AnalysisException:
            return False

    def create_tables(self) -> None:
        """Creates every missing table and the commit log; existing data is untouched."""
        names = [*self.append_tables, *self.snapshot_tables]
        with ThreadPoolExecutor(len(names)) as pool:
            list(pool.map(self._create_table, names))
        if not self._exists(self.path("_commits"), COMMITS, "json"):
            self.spark.createDataFrame([], COMMITS).write.mode("append").json(self.path("_commits"))

    def _create_table(self, name: str) -> None:
        schema = self._stored_schema(name)
        if not self._exists(self.path(name), schema, "parquet"):
            (self.spark.createDataFrame([], schema).write.mode("append")
             .partitionBy(*schema.names[len(self.schema(name)):]).parquet(self.path(name)))

    # writes
    def stage(self, name: str, df: DataFrame, load_id: str | None, attempt: str) -> None:
        """Writes ``df`` as the attempt's rows of table ``name``; invisible until committed.

        Without a ``load_id`` the rows name their loads themselves, in a column of that name.
        """
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema(name).fields]
        load = F.col("load_id") if load_id is None else F.lit(load_id).alias("load_id")
        rows = df.select(*cols, load, F.lit(attempt).alias("attempt"))
        partitions = list(PARTITIONS)
        if name == "calls":
            # Files of about equal size for each month, however many tasks the rows come from.
            rows = rows.withColumn(MONTH, month_start("date_of_call")).hint("rebalance", MONTH)
            partitions.append(MONTH)
        rows.write.mode("append").partitionBy(*partitions).parquet(self.path(name))

    def next_number(self) -> int:
        """The number that the next commit gets."""
        return (self.commits().agg(F.max("number")).first()[0] or 0) + 1

    def commit(self, load_id: str | list[str], attempt: str, tables: Iterable[str], basis: str | None = None,
               number: int | None = None) -> None:
        """Makes the attempt's staged rows of ``tables`` visible, all at once.

        ``basis`` optionally says what a snapshot was computed from.  A writer of many commits in
        a row may count their ``number`` on from the first.  Several loads of one attempt can be
        committed in one write; they are numbered in the order given.
        """
        loads = [load_id] if isinstance(load_id, str) else load_id
        place = F.col("id")
        values = {"load_id": F.get(F.array(*map(F.lit, loads)), place), "attempt": attempt, "tables": F.array(*map(F.lit, sorted(set(tables)))),
                  "committed_at": dt.datetime.now(), "number": place + (number or self.next_number()), "basis": basis}
        (self.spark.range(0, len(loads), numPartitions=1)
         .select(*[F.lit(values[field.name]).cast(field.dataType).alias(field.name) for field in COMMITS])
         .write.mode("append").json(self.path("_commits")))

    # reads
    def commits(self) -> DataFrame:
        return self.spark.read.schema(COMMITS).json(self.path("_commits"))

    def is_committed(self, load_id: str) -> bool:
        return not self.commits().filter(F.col("load_id") == load_id).isEmpty()

    def committed(self, prefix: str) -> set[str]:
        """The committed loads whose IDs begin with ``prefix``."""
        return {row.load_id for row in self.commits().filter(F.col("load_id").startswith(prefix)).select("load_id").collect()}

    def _visible(self, name: str) -> DataFrame:
        """The commits that make rows of ``name`` visible."""
        found = self.commits().filter(F.array_contains("tables", name))
        return found.orderBy(F.desc("number")).limit(1) if name in self.snapshot_tables else found

    def newest(self, name: str) -> Row | None:
        """The commit of snapshot table ``name``'s newest version."""
        return self._visible(name).first()

    def _rows(self, name: str, keys: DataFrame) -> DataFrame:
        data = self.spark.read.schema(self._stored_schema(name)).parquet(self.path(name))
        return data.join(keys.select(*PARTITIONS), list(PARTITIONS), "left_semi").drop(*PARTITIONS, *self._month(name))

    def calls_by_month(self) -> DataFrame:
        """The committed calls with their ``call_month``, by which they are stored, and ``load_id``.

        A filter on the month leaves the files of all other months unread.
        """
        data = self.spark.read.schema(self._stored_schema("calls")).parquet(self.path("calls"))
        return data.join(self._visible("calls").select(*PARTITIONS), list(PARTITIONS), "left_semi").drop("attempt")

    def read(self, name: str, loads: Callable[[Column], Column] | None = None) -> DataFrame:
        """The committed contents of table ``name``.

        ``loads`` optionally restricts the rows to loads whose ID meets a condition.
        """
        keys = self._visible(name)
        return self._rows(name, keys if loads is None else keys.filter(loads(F.col("load_id"))))

    def read_load(self, name: str, load_id: str) -> DataFrame:
        """The rows of table ``name`` committed by load ``load_id``."""
        return self.read(name, lambda load: load == load_id)

    def read_staged(self, name: str, attempt: str) -> DataFrame:
        """The rows an attempt has staged in table ``name`` (committed or not), with their ``load_id``."""
        data = self.spark.read.schema(self._stored_schema(name)).parquet(self.path(name))
        return data.filter(F.col("attempt") == attempt).drop("attempt", *self._month(name))

    def read_since(self, name: str, number: int) -> DataFrame:
        """The rows of table ``name`` committed after the commit with this number."""
        return self._rows(name, self._visible(name).filter(F.col("number") > number))

    def read_numbered(self, name: str) -> DataFrame:
        """The committed rows of table ``name``, each with the ``number`` of its commit."""
        data = self.spark.read.schema(self._stored_schema(name)).parquet(self.path(name))
        return data.join(self._visible(name).select(*PARTITIONS, "number"), list(PARTITIONS)).drop(*PARTITIONS)

    def replace(self, name: str, df: DataFrame, load_id: str | None = None, basis: str | None = None) -> str:
        """Stores ``df`` as the new complete version of snapshot table ``name``."""
        if name not in self.snapshot_tables:
            raise KeyError(f"{name} is not a snapshot table")
        load_id = load_id or f"{name}-{new_attempt()}"
        attempt = new_attempt()
        self.stage(name, df, load_id, attempt)
        self.commit(load_id, attempt, [name], basis)
        return load_id
