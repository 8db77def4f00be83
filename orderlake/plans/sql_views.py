"""Answering report questions in SQL over a named view of the cleaned orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VIEW = "transactions_view"

# The top-cities report as one Spark SQL statement over the view: exact sums in whole
# cents (NaN and infinities skipped), mean rounded half up to cents, ties broken by city.
TOP_CITIES_SPARK_SQL = """
SELECT city,
       COUNT(order_id) AS total_orders,
       SUM(cents) / 100D AS city_revenue,
       ROUND(try_divide(SUM(cents) / 100D, COUNT(cents)), 2) AS city_avg_order_value
FROM (SELECT city, order_id,
             CAST(rint(IF(abs(net_revenue) < CAST('Infinity' AS DOUBLE), net_revenue, NULL) * 100D) AS BIGINT) AS cents
      FROM transactions_view
      WHERE order_status = 'COMPLETED' AND city <> 'Unknown City')
GROUP BY city
ORDER BY city_revenue DESC NULLS LAST, city ASC
LIMIT {k}
"""


def register_view(cleaned: DataFrame, name: str = VIEW) -> None:
    """Register the cleaned rows under ``name`` for this session; no data is stored."""
    cleaned.createOrReplaceTempView(name)


def top_cities_sql(spark: SparkSession, cleaned: DataFrame, k: int = 5) -> DataFrame:
    """Register the view, then answer the top-cities question with one SQL statement."""
    register_view(cleaned)
    return spark.sql(TOP_CITIES_SPARK_SQL.format(k=int(k)))
