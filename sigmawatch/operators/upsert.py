"""Result tables that change batch by batch, on plain Parquet.

``DayTables`` keeps several tables in one folder.  Each is split by UTC day, and a batch
rewrites only the days its rows fall on: the day's rows and the new ones are reduced to one row per
key and written beside the old version.  A small commit file then names the current version
of every day of every table.  So

* readers see all tables as of the same batch, before or after it but never between;
* a batch that fails half-way leaves what readers see untouched, and a committed batch that is run
  again changes nothing;
* at most two versions of a day are stored, however many batches touched it.  A third batch on the same
  day takes the place of the older one, so a read should not last longer than two batches.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sigmawatch.session import folder_entries, write_small_file

DAY_US = 86_400_000_000
DAY, VERSION = "day", "version"


@dataclass(frozen=True)
class KeyedTable:
    """One row per ``keys``.  ``time`` names the column whose day a row is stored under, which equal keys
    share.  Of rows with equal keys the largest ``order`` columns win, or else the newer row.
    ``schema`` may be a DDL string."""

    schema: StructType | str
    keys: tuple[str, ...]
    time: str
    order: tuple[str, ...] = ()


def day_of(time: str):
    """The UTC day of a timestamp or date column, counted from 1970; -1 where there is no time."""
    return F.coalesce(F.floor(F.unix_micros(F.col(time).cast("timestamp")) / F.lit(DAY_US)).cast("bigint"), F.lit(-1).cast("bigint"))


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the largest ``order`` columns for each key.  Every column is shuffled once."""
    kept = [*order, *[c for c in rows.columns if c not in (*keys, *order)]]
    latest = rows.groupBy(*keys).agg(F.max(F.struct(*kept)).alias("_row"))
    return latest.select(*[c if c in keys else F.col("_row")[c].alias(c) for c in rows.columns])


class DayTables:
    def __init__(self, spark: SparkSession, path: str, tables: dict[str, KeyedTable]):
        self.spark, self.path = spark, path.rstrip("/")
        self.tables: dict[str, KeyedTable] = {}
        #: Versions written since the last commit by table and day; none where a day was emptied.
        self._pending: dict[str, dict[str, int | None]] = {}
        for name, table in tables.items():
            self.add(name, table)
        self._last: dict = {"batch": -1, "mark": None, "days": {}}

    def add(self, name: str, table: KeyedTable) -> None:
        schema = StructType.fromDDL(table.schema) if isinstance(table.schema, str) else table.schema
        self.tables[name] = replace(table, schema=schema)
        self._pending[name] = {}

    # -- commits ----------------------------------------------------------------
    def _commit(self) -> dict:
        """The newest commit: its batch, its mark, and the version of each day by table."""
        newest = max((int(name) for name in folder_entries(self.spark, f"{self.path}/commits") if name.isdigit()), default=-1)
        if newest != self._last["batch"]:
            self._last = json.loads(self.spark.read.text(f"{self.path}/commits/{newest}").first()[0])
        return self._last

    def committed(self, batch_id: int) -> bool:
        """Whether the batch, or a later one, is already part of the tables."""
        return batch_id <= self._commit()["batch"]

    @property
    def mark(self) -> int | dict | None:
        """What the newest commit noted, for example how far event time had come."""
        return self._commit()["mark"]

    def commit(self, batch_id: int, mark: int | dict | None = None) -> None:
        """Show readers everything merged since the last commit."""
        before = self._commit()["days"]
        days = {name: {d: v for d, v in (before.get(name, {}) | new).items() if v is not None} for name, new in self._pending.items()}
        latest = {"batch": int(batch_id), "mark": mark, "days": days}
        write_small_file(self.spark, f"{self.path}/commits/{int(batch_id)}", json.dumps(latest))
        self._last = latest
        emptied = [self._folder(name, d, v) for name, new in self._pending.items() for d, gone in new.items() if gone is None for v in (0, 1)]
        for folder in emptied:
            self.spark.range(0).write.mode("overwrite").parquet(folder)
        self._pending = {name: {} for name in self.tables}

    # -- writes -------------------------------------------------------------------
    def merge(self, name: str, rows: DataFrame) -> None:
        """Add rows to a table, in place of those with the same keys; visible after the next commit."""
        table = self.tables[name]
        rows = rows.select(*table.schema.names).withColumn(DAY, day_of(table.time)).persist()
        days = [r[0] for r in rows.select(DAY).distinct().collect()]
        if days:
            old = self.read(name, days, merged=True).withColumn(DAY, day_of(table.time))
            both = old.withColumn("_new", F.lit(False)).unionByName(rows.withColumn("_new", F.lit(True)))
            # In order of day and key, rows of a key meet and few tasks write to each day, so this is the only shuffle.
            dealt = both.repartitionByRange(DAY, *table.keys)
            self._write(name, latest_per_key(dealt, [DAY, *table.keys], [*table.order, "_new"]).drop("_new"), days)
        rows.unpersist()

    def replace(self, name: str, rows: DataFrame, days: list[int]) -> None:
        """Let ``rows`` be all that a table holds on ``days``; visible after the next commit."""
        rows = rows.select(*self.tables[name].schema.names).withColumn(DAY, day_of(self.tables[name].time)).persist()
        filled = [r[0] for r in rows.select(DAY).distinct().collect()]
        if filled:
            self._write(name, rows.hint("rebalance", DAY), filled)
        self._pending[name] |= {str(d): None for d in days if d not in filled}
        rows.unpersist()

    def _write(self, name: str, rows: DataFrame, days: list[int]) -> None:
        current = self._commit()["days"].get(name, {})
        versions = {d: 1 - current.get(str(d), 1) for d in days}
        version = F.create_map(*[F.lit(int(x)).cast("bigint") for pair in versions.items() for x in pair])[F.col(DAY)]
        (rows.withColumn(VERSION, version).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(DAY, VERSION).parquet(f"{self.path}/{name}"))
        self._pending[name] |= {str(d): v for d, v in versions.items()}

    def compact_to(self, path: str) -> DayTables:
        """The current rows as new tables in ``path``, without older versions; later merges go on there."""
        target = DayTables(self.spark, path, self.tables)
        for name in self.tables:
            target.replace(name, self.read(name), self.days(name))
        target.commit(self._commit()["batch"], self.mark)
        return target

    # -- reads ----------------------------------------------------------------------
    def _folder(self, name: str, day: str, version: int) -> str:
        return f"{self.path}/{name}/{DAY}={day}/{VERSION}={version}"

    def _versions(self, name: str, merged: bool) -> dict[str, int | None]:
        return self._commit()["days"].get(name, {}) | (self._pending[name] if merged else {})

    def days(self, name: str, merged: bool = False) -> list[int]:
        """The days on which a table has rows."""
        return sorted(int(d) for d, version in self._versions(name, merged).items() if version is not None)

    def read(self, name: str, days: list[int] | None = None, merged: bool = False) -> DataFrame:
        """The table as of the newest commit, empty before the first; optionally only some days of it.
        ``merged`` includes what was merged since, for further steps of the same batch."""
        versions = self._versions(name, merged)
        wanted = sorted(versions) if days is None else [str(d) for d in days]
        folders = [self._folder(name, d, versions[d]) for d in wanted if versions.get(d) is not None]
        schema = self.tables[name].schema
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
