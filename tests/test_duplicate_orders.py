"""Order ids that occur more than once: what counts as a version, and what moves between tasks."""

from orderlake.operators.quality import duplicate_order_report

COLUMNS = "order_id string, customer_name string, city string, unit_price double, order_status string, ingested_at timestamp"


def test_versions_differ_by_which_column_is_null(spark):
    # Made-up orders for the test.
    rows = [
        ("O1", "Ana", None, 1.0, "PENDING", None),
        ("O1", None, "Ana", 1.0, "PENDING", None),
        ("O1", None, "Ana", 1.0, "PENDING", None),
        ("O2", "Ana", "Oslo", 0.0, "PENDING", None),
        ("O2", "Ana", "Oslo", -0.0, "PENDING", None),
        ("O3", "Ana", "Oslo", 1.0, "PENDING", None),
    ]
    got = {(r["order_id"], r["copies"], r["versions"]) for r in duplicate_order_report(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got == {("O1", 3, 2), ("O2", 2, 1)}


def test_only_reported_columns_are_shuffled(spark, tmp_path):
    spark.createDataFrame([("O1", "Ana", "Oslo", 1.0, "PENDING", None)], COLUMNS).write.parquet(f"{tmp_path}/orders")
    plan = duplicate_order_report(spark.read.parquet(f"{tmp_path}/orders"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
    assert not any("city" in line for line in plan.splitlines() if "Aggregate" in line)
