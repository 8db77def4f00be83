"""Which products the same customers buy, together or one after another."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.cleaning import COMPLETED_ORDERS_SQL, completed_orders
from orderlake.operators.spread import join_per_key
from orderlake.session import materialize, staged


def products_bought_together(cleaned: DataFrame) -> DataFrame:
    """Customers and lift of each pair of products that at least one customer bought both of.

    Lift is how much more often the two meet than if customers chose them
    independently. Customers with the same set of products are counted first,
    so pairs are formed once per distinct set; a set is at most as long as the
    product list.
    """
    bought = completed_orders(cleaned).where("customer_id is not null and product_name is not null")
    sets = bought.groupBy("customer_id").agg(F.array_sort(F.collect_set("product_name")).alias("products"))
    sets = sets.groupBy("products").agg(F.count("*").alias("n"))
    # A product paired with itself counts its customers.
    rest = sets.select("n", "products", F.posexplode("products").alias("at", "product_a"))
    pairs = rest.select("n", "product_a", F.explode(F.expr("slice(products, at + 1, size(products))")).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.sum("n").alias("customers_both"))
    alone = pairs.where("product_a = product_b")
    a = alone.select("product_a", F.col("customers_both").alias("customers_a"))
    b = alone.select("product_b", F.col("customers_both").alias("customers_b"))
    everyone = sets.agg(F.sum("n").alias("everyone"))
    together = pairs.where("product_a <> product_b").join(a, "product_a").join(b, "product_b").crossJoin(F.broadcast(everyone))
    lift = F.col("customers_both").cast("double") * F.col("everyone") / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return together.select("product_a", "product_b", "customers_a", "customers_b", "customers_both", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, product_name AS p FROM ({COMPLETED_ORDERS_SQL})
           WHERE customer_id IS NOT NULL AND product_name IS NOT NULL),
s AS (SELECT p, COUNT(*) AS n FROM b GROUP BY p),
t AS (SELECT x.p AS product_a, y.p AS product_b, COUNT(*) AS n
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.p < y.p GROUP BY 1, 2)
SELECT product_a, product_b, sa.n AS customers_a, sb.n AS customers_b, t.n AS customers_both,
  CAST(t.n AS DOUBLE) * (SELECT COUNT(DISTINCT customer_id) FROM b) / (CAST(sa.n AS DOUBLE) * sb.n) AS lift
FROM t JOIN s sa ON sa.p = product_a JOIN s sb ON sb.p = product_b"""


def purchase_sequences(cleaned: DataFrame, one_in: int = 50, least: int = 5) -> DataFrame:
    """Products that at least ``least`` customers, and one customer in ``one_in``, buy one after another.

    Each purchase of a sequence comes strictly later than the one before; others
    may lie between. Sequences grow by one product per pass. All that a pass
    needs of a customer is the earliest time at which each sequence so far is
    complete, so the purchases of a very busy customer are reduced to the first
    one of each product after each such time, inside every task.
    """
    rows = completed_orders(cleaned).where("customer_id IS NOT NULL AND product_name IS NOT NULL AND order_timestamp IS NOT NULL")
    bought = staged(rows.select("customer_id", "product_name", F.col("order_timestamp").alias("at")).distinct(), "purchases")
    everyone = bought.select("customer_id").distinct().count()
    followed = bought.groupBy("customer_id", "product_name").agg(F.min("at").alias("done"))
    followed = followed.select("customer_id", F.array("product_name").alias("products"), "done")
    found = []
    while True:
        followed = staged(followed, "followed-sequences")
        counts = followed.groupBy("products").agg(F.count("*").alias("customers"))
        counts = materialize(counts.where((F.col("customers") >= least) & (F.col("customers") * one_in >= everyone)))
        found.append(counts)
        if counts.isEmpty():
            break
        followed = _one_product_longer(_common(followed, counts), bought)
    longer = functools.reduce(DataFrame.unionByName, found).where("size(products) > 1")
    return longer.select("products", "customers", (F.col("customers") / F.lit(everyone)).alias("share"))


def _common(followed: DataFrame, counts: DataFrame) -> DataFrame:
    """The followed sequences that are listed in ``counts``, a list so short that the far larger table stays in place."""
    return join_per_key(followed, counts.select("products"), ["products"])


def _one_product_longer(followed: DataFrame, bought: DataFrame) -> DataFrame:
    """Each followed sequence with each product bought after it, and the earliest time of that purchase."""
    times = followed.groupBy("customer_id").agg(F.collect_set("done").alias("times"))
    after = F.expr("array_max(filter(times, t -> t < at))")
    firsts = join_per_key(bought, times, ["customer_id"]).withColumn("after", after).where("after IS NOT NULL")
    firsts = firsts.groupBy("customer_id", "product_name", "after").agg(F.min("at").alias("at"))
    firsts = firsts.groupBy("customer_id", "product_name").agg(F.collect_list(F.struct("at", "after")).alias("firsts"))
    longer = followed.join(firsts, "customer_id").withColumn("done", F.expr("array_min(filter(firsts, f -> f.after >= done)).at"))
    return longer.where("done IS NOT NULL").select("customer_id", F.concat("products", F.array("product_name")).alias("products"), "done")
