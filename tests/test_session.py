"""Shared-folder helpers: jobs stage under the session's checkpoint folder, each run in a new place."""

from pyspark.sql import functions as F

from orderlake.session import materialize, shared_dir, work_area


def test_work_areas_are_unique_and_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = work_area(spark, "job"), work_area(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_materialize_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(100).withColumn("x", F.col("id") * 2)
    m = materialize(df)
    assert sorted(r["x"] for r in m.collect()) == [i * 2 for i in range(100)]
    assert "Range" not in m._jdf.queryExecution().optimizedPlan().toString()
