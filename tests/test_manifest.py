"""Tables that change in one step: replacing, appending, upserting, merging files, and stops on the way."""

import uuid

import pytest
from pyspark.sql import functions as F

from meterline.operators.manifest import ManifestTable, VersionConflict
from meterline.session import checkpoint_root

SCHEMA = "key string, month int, value int"


@pytest.fixture
def table(spark):
    return ManifestTable(spark, f"{checkpoint_root(spark)}/tests/manifest-{uuid.uuid4().hex}", F.col("month"))


def _rows(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def test_replace_append_and_upsert(spark, table):
    assert table.version().number == 0
    with pytest.raises(FileNotFoundError):
        table.read()
    frame = lambda *rows: spark.createDataFrame(rows, SCHEMA)
    table.replace(frame(("old", 9, 9)))
    table.replace(frame(("a", 1, 1), ("b", 2, 1), ("m", 4, 1), (None, None, 1)), mark="x")
    table.append(frame(("c", 2, 1)))
    before = table.version()
    assert before.facts == {"mark": "x"}
    batch = frame(("b", 2, 5), ("n", 2, 5), ("m", 3, 5))
    assert table.upsert(batch, ["key"]) == ["2", "3", "4"]
    expected = [("a", 1, 1), ("b", 2, 5), ("c", 2, 1), ("m", 3, 5), ("n", 2, 5), (None, None, 1)]
    assert _rows(table) == sorted(expected, key=str)
    after = table.version()
    assert after.parts["1"] == before.parts["1"] and "4" not in after.parts and len(after.parts["2"]) == 1
    table.upsert(batch, ["key"])
    assert _rows(table) == sorted(expected, key=str)
    assert table.upsert(frame(), ["key"]) == [] and table.version().number == after.number + 1
    assert sorted(r.key for r in table.read(parts=["2"]).collect()) == ["b", "c", "n"]
    assert sorted(r.key or "" for r in table.read(before).collect()) == ["", "a", "b", "c", "m"]


def test_a_stop_before_publishing_leaves_the_old_table(spark, table, monkeypatch):
    table.replace(spark.createDataFrame([("a", 1, 1), ("b", 2, 1)], SCHEMA))

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(table, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            table.upsert(spark.createDataFrame([("a", 3, 5), ("b", 2, 5)], SCHEMA), ["key"])
    assert _rows(table) == [("a", 1, 1), ("b", 2, 1)]


def test_of_two_writers_from_one_version_the_second_fails(spark, table):
    rows = spark.createDataFrame([("a", 1, 1)], SCHEMA)
    base = table.replace(rows)
    first, second = table.write(rows), table.write(rows)
    table.publish(base, first, rows.schema)
    with pytest.raises(VersionConflict):
        table.publish(base, second, rows.schema)
    assert table.version().parts == first


def test_merging_files_keeps_all_rows(spark, table):
    for i in range(3):
        table.append(spark.createDataFrame([("a", 1, i), ("a", 1, i)], SCHEMA))
    table.append(spark.createDataFrame([("b", 2, None)], SCHEMA))
    before, version = _rows(table), table.version()
    assert table.compact() == ["1"]
    assert {k: len(v) for k, v in table.data_files().items()} == {"1": 1, "2": 1}
    assert _rows(table) == before and table.version().parts["2"] == version.parts["2"]
    assert table.compact() == [] and table.version().number == version.number + 1
