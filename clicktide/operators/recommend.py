"""Product recommendations by item-based collaborative filtering.

Two products are similar if the same buyers buy both.  A buyer's candidates are
the products most similar to what they bought, scored by the sum of these
similarities; popular products fill up what is missing.  Buyers and products
are never multiplied: every step joins on a key and grows in proportion to the
purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.operators.commerce import purchases, top_k_per

# A product of a basket is paired with this many others on either side of a shuffled circle. That is all of
# them in baskets of up to twice as many; in larger ones each pair found stands for several.
CIRCLE = 100
# Similar products that are kept for each product.
NEIGHBOURS = 200


def baskets(events: DataFrame) -> DataFrame:
    """``user_id`` and ``product_id``, each pair once."""
    return purchases(events).select("user_id", F.col("prop_product_id").alias("product_id")).where("product_id is not null").distinct()


def similar_products(bought: DataFrame, circle: int = CIRCLE, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``product_id``, ``similar_id`` and ``similarity`` of the most similar products.

    The similarity is the number of common buyers, each counting less the more
    they buy, divided by the root of both products' buyers.
    """
    place = Window.partitionBy("user_id").orderBy(F.xxhash64("user_id", "product_id"), "product_id")
    basket = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    placed = bought.join(basket, "user_id").withColumn("place", F.row_number().over(place) - 1)
    # Going round half of the circle meets every pair once, but opposite places of an even one twice.
    steps = F.least(F.floor(F.col("size") / 2), F.lit(circle))
    step = placed.withColumn("steps", steps).withColumn("step", F.explode(F.sequence(F.lit(1).cast("long"), "steps")))
    once = F.when(F.col("step") * 2 == F.col("size"), 0.5).otherwise(1.0)
    stands_for = (F.col("size") - 1) / F.least(F.col("size") - 1, 2 * F.col("steps"))
    weight = once * stands_for / F.log2(F.col("size") + 1)
    asked = step.select("user_id", F.col("product_id").alias("one"), ((F.col("place") + F.col("step")) % F.col("size")).alias("place"), weight.alias("weight"))
    pairs = asked.join(placed.select("user_id", F.col("place").cast("long").alias("place"), F.col("product_id").alias("other")), ["user_id", "place"])
    pairs = pairs.groupBy(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")).agg(F.sum("weight").alias("weight"))
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    for side in ("one", "other"):
        pairs = pairs.join(buyers.select(F.col("product_id").alias(side), F.col("buyers").alias(f"{side}_buyers")), side)
    both = F.explode(F.array(F.struct(F.col("one").alias("product_id"), F.col("other").alias("similar_id")), F.struct(F.col("other").alias("product_id"), F.col("one").alias("similar_id"))))
    similarity = F.col("weight") / F.sqrt(F.col("one_buyers") * F.col("other_buyers"))
    similar = pairs.select(both.alias("pair"), similarity.alias("similarity")).select("pair.*", "similarity")
    return top_k_per(similar, "product_id", [F.col("similarity").desc(), "similar_id"], neighbours).drop("rank")


def beside_bought(bought: DataFrame, similar: DataFrame) -> DataFrame:
    """Every purchase with each product similar to the bought one.

    This is far more than either table holds, so their small size must not put it all into few tasks.
    """
    tasks = int(bought.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return bought.repartition(tasks, "product_id").join(similar.repartition(tasks, "product_id", "similar_id"), "product_id")


def recommend_products(events: DataFrame, k: int = 10, circle: int = CIRCLE, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` best products for every buyer that they haven't bought, or all of them if fewer remain.

    Products similar to a bought one come first, with a ``score`` above 1; the
    rest follow by their number of buyers, with one below.
    """
    bought = baskets(events).checkpoint()
    similar = similar_products(bought, circle, neighbours)
    liked = beside_bought(bought, similar).groupBy("user_id", F.col("similar_id").alias("product_id")).agg((F.sum("similarity") + 1).alias("score"))
    # Among the most popular products, as many as a buyer has bought and k more, at least k are new to them.
    popular = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).checkpoint()
    place = _places(popular)
    wanted = bought.groupBy("user_id").agg(F.explode(F.sequence(F.lit(1).cast("long"), F.count(F.lit(1)) + k)).alias("place"))
    filling = wanted.join(place, "place").select("user_id", "product_id", (1 / (F.col("place") + 1)).alias("score"))
    best = liked.union(filling).groupBy("user_id", "product_id").agg(F.max("score").alias("score"))
    best = best.join(bought, ["user_id", "product_id"], "left_anti")
    return top_k_per(best, "user_id", [F.col("score").desc(), "product_id"], k).select("user_id", "rank", "product_id", "score")


def _places(popular: DataFrame) -> DataFrame:
    """Products with their ``place`` by number of buyers, counted within each number and then over all numbers."""
    within = Window.partitionBy("buyers").orderBy("product_id")
    before = Window.orderBy(F.col("buyers").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sizes = popular.groupBy("buyers").agg(F.count(F.lit(1)).alias("products")).withColumn("before", F.coalesce(F.sum("products").over(before), F.lit(0)))
    return popular.withColumn("within", F.row_number().over(within)).join(sizes, "buyers").select("product_id", (F.col("before") + F.col("within")).alias("place"))
