"""Record versions across block edges, against a walk through the sorted records."""

import tempfile

import pytest

from tablelens.operators.versions import record_versions


@pytest.mark.parametrize("block_rows", [1, 3, 100])
def test_versions_equal_a_walk_through_the_records(spark, block_rows):
    values = [1, 1, None, None, 1, 2, 2, 2, 1]
    rows = [("hot", t, v, "x") for t, v in enumerate(values)] + [("a", 5, None, None), ("z", 1, 3, "x"), ("z", 2, 3, "y"), (None, 1, 1, "x")]
    table = spark.createDataFrame(rows, "name string, at long, v long, w string").repartition(4)
    found = record_versions(table, "name", ["at"], "at", ["v", "name", "w"], block_rows).orderBy("name", "version").collect()
    assert [tuple(r) for r in found] == [
        ("a", 1, 5, None, 1, None, None, None),
        ("hot", 1, 0, 2, 2, None, 1, "x"), ("hot", 2, 2, 4, 2, "v", None, "x"), ("hot", 3, 4, 5, 1, "v", 1, "x"), ("hot", 4, 5, 8, 3, "v", 2, "x"), ("hot", 5, 8, None, 1, "v", 1, "x"),
        ("z", 1, 1, 2, 1, None, 3, "x"), ("z", 2, 2, None, 1, "w", 3, "y"),
    ]


def test_records_of_ordinary_keys_move_once(spark):
    table = spark.createDataFrame([("a", 1, 1), ("a", 2, 2), ("b", 1, 1)], "name string, at long, v long").repartition(4)
    work = tempfile.mkdtemp(prefix="tablelens-versions-")
    table.write.parquet(f"{work}/table")
    plan = record_versions(spark.read.parquet(f"{work}/table"), "name", ["at"], "at", ["v", "name"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Scan parquet" in plan
