"""Tables that change batch by batch: merges, commits, reruns and stored size."""

import os
import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sigmawatch import session
from sigmawatch.operators.upsert import DayTables, KeyedTable
from sigmawatch.session import shared_dir
from sigmawatch.sources.tables import read_table

T0 = datetime(2026, 2, 2)
SCHEMA = "k long, day_at timestamp, v long"
TABLE = KeyedTable(SCHEMA, ("k",), "day_at")


def _path(spark, label):
    return f"{shared_dir(spark)}/tests/{label}-{uuid.uuid4().hex[:8]}"


def _rows(spark, pairs):
    """Made-up rows; key k lies on day k // 10."""
    return spark.createDataFrame([(k, T0 + timedelta(days=k // 10), v) for k, v in pairs], SCHEMA)


def _held(tables, name="t"):
    return {r.k: r.v for r in tables.read(name).collect()}


def _size(path):
    return sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(path.removeprefix("file:")) for f in files)


def test_readers_see_committed_batches_of_all_tables(spark):
    path = _path(spark, "days")
    tables, reader = (DayTables(spark, path, {"t": TABLE, "u": TABLE}) for _ in range(2))
    assert _held(reader) == {} and not reader.committed(0)
    tables.merge("t", _rows(spark, [(1, 1), (12, 1)]))
    tables.merge("u", _rows(spark, [(1, 1)]))
    assert _held(reader) == _held(reader, "u") == {}
    tables.commit(0, mark=7)
    assert (_held(reader), _held(reader, "u"), reader.mark) == ({1: 1, 12: 1}, {1: 1}, 7)
    tables.merge("t", _rows(spark, [(1, 2), (2, 2)]))
    # A writer that stops here and starts again leaves no trace of the unfinished batch.
    tables = DayTables(spark, path, {"t": TABLE, "u": TABLE})
    assert _held(reader) == {1: 1, 12: 1} and tables.committed(0) and not tables.committed(1)
    tables.merge("t", _rows(spark, [(1, 3)]))
    tables.commit(1)
    assert _held(reader) == {1: 3, 12: 1} and _held(reader, "u") == {1: 1}


def test_stored_size_follows_the_rows_not_the_batches(spark):
    path = _path(spark, "size")
    tables = DayTables(spark, path, {"t": TABLE})
    sizes = []
    for batch in range(12):
        tables.merge("t", _rows(spark, [(k, batch) for k in range(40)]))
        tables.commit(batch)
        sizes.append(_size(f"{path}/t"))
    assert _held(tables) == dict.fromkeys(range(40), 11)
    assert sizes[-1] <= 1.1 * sizes[1]
    tables.replace("t", tables.read("t").where("k >= 10"), [15000, *tables.days("t")])
    tables.commit(12)
    assert sorted(_held(tables)) == [*range(10, 40)] and len(tables.days("t")) == 3
    compact = tables.compact_to(_path(spark, "compact"))
    assert _held(compact) == _held(tables) and _size(f"{compact.path}/t") < 0.6 * _size(f"{path}/t")


def test_a_merge_shuffles_rows_once(spark, monkeypatch, capsys):
    tables = DayTables(spark, _path(spark, "merge"), {"t": TABLE})
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda writer, path: writer._df.explain())
    tables.merge("t", _rows(spark, [(1, 1), (12, 1)]))
    assert capsys.readouterr().out.count("Exchange ") == 1


def test_larger_tables_are_shuffled_over_more_tasks(spark, monkeypatch):
    folder = _path(spark, "sized")
    _rows(spark, [(k, k) for k in range(1000)]).coalesce(1).write.parquet(f"{folder}/made_up.parquet")
    size, before = _size(f"{folder}/made_up.parquet"), session.shuffle_tasks(spark)
    try:
        monkeypatch.setattr(session, "TASK_BYTES", size // (8 * before))
        read_table(spark, folder, "made_up")
        assert session.shuffle_tasks(spark) >= 4 * before
        monkeypatch.setattr(session, "TASK_BYTES", size)
        read_table(spark, folder, "made_up")
        assert session.shuffle_tasks(spark) >= 4 * before
    finally:
        spark.conf.unset(session.SHUFFLE_TASKS)


def test_partitions_are_joined_up_to_a_bound(spark):
    folder, before = _path(spark, "joined"), spark.conf.get(session.JOINED)
    _rows(spark, [(1, 1)]).write.parquet(f"{folder}/made_up.parquet")
    try:
        for given, kept in [("64MB", str(session.JOINED_BYTES)), ("1MB", "1MB")]:
            spark.conf.set(session.JOINED, given)
            read_table(spark, folder, "made_up")
            assert spark.conf.get(session.JOINED) == kept
    finally:
        spark.conf.set(session.JOINED, before)
