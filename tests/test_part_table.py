"""Tables that are replaced part by part."""

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from restorekit.sources.part_table import PartTable

SCHEMA = StructType([StructField("n", LongType(), True)])


def _rows(spark, numbers):
    return spark.createDataFrame([(n, f"p{n % 3}") for n in numbers], "n long, part string")


def _read(table, **options):
    return sorted(r.n for r in table.read(**options).collect())


def test_parts_are_replaced_and_removed(spark, tmp_path):
    table = PartTable(spark, str(tmp_path / "a table"), SCHEMA)
    assert _read(table) == [] and table.newest() == -1
    table.replace(_rows(spark, range(6)), ["p0", "p1", "p2"])
    table.replace(_rows(spark, [7]), ["p1", "p2"])
    assert _read(table) == [0, 3, 7] and _read(table, parts=["p1", "p9"]) == [7]
    assert _read(table, upto=0) == list(range(6))
    assert _read(PartTable(spark, table.root, SCHEMA)) == [0, 3, 7]


def test_a_job_killed_while_committing_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    table = PartTable(spark, str(tmp_path / "t"), SCHEMA)
    table.replace(_rows(spark, [0, 1]), ["p0", "p1"])

    def killed(*_args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(spark, "createDataFrame", killed)  # new files are there, their list is not
        table.replace(table.read().selectExpr("n + 3 as n", "'p0' as part"), ["p0", "p1"])
    assert len(list((tmp_path / "t" / "parts").iterdir())) == 2
    assert _read(PartTable(spark, table.root, SCHEMA)) == [0, 1]


def test_committing_a_number_again_starts_from_the_one_before(spark, tmp_path):
    table = PartTable(spark, str(tmp_path / "t"), SCHEMA)
    table.replace(_rows(spark, [0]), ["p0"], 0)
    for _ in range(2):
        table.replace(table.read(["p0"], 0).selectExpr("n + 3 as n", "'p0' as part"), ["p0"], 1)
    assert _read(table) == [3]
