"""Whether promotions paid, and which products stores promote together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def promotion_payoff(promo: DataFrame, prices: DataFrame) -> DataFrame:
    """Per item, rows, mean quantity and mean discounted revenue with and
    without promotion, and the revenue the promotion weeks gained in total.

    Rows without a quantity or discount are left out; a discount above 1 was
    entered in percent.  Only the flag ``Y`` marks a promotion.  Items without
    a price have no revenue.
    """
    discount = F.when(F.col("pro_percent") > 1, F.col("pro_percent") / 100).otherwise(F.col("pro_percent"))
    sold = promo.where("qty IS NOT NULL AND pro_percent IS NOT NULL").select(
        "item", "qty", discount.alias("discount"), F.coalesce(F.col("promotion") == "Y", F.lit(False)).alias("promoted")
    )
    rows = sold.join(prices.select("item", "price"), "item", "left").withColumn(
        "revenue", F.col("qty") * (F.col("price") - F.col("price") * F.col("discount"))
    )
    promoted, plain = F.col("promoted"), ~F.col("promoted")
    out = rows.groupBy("item").agg(
        F.count_if(promoted).alias("promo_rows"),
        F.count_if(plain).alias("plain_rows"),
        F.avg(F.when(promoted, F.col("qty"))).alias("promo_qty"),
        F.avg(F.when(plain, F.col("qty"))).alias("plain_qty"),
        F.avg(F.when(promoted, F.col("revenue"))).alias("promo_revenue"),
        F.avg(F.when(plain, F.col("revenue"))).alias("plain_revenue"),
    )
    return out.withColumn("revenue_gain", F.col("promo_rows") * (F.col("promo_revenue") - F.col("plain_revenue")))


def promotion_baskets(promo: DataFrame) -> DataFrame:
    """The distinct ``products`` with promotion flag ``Y`` of each store and year-week."""
    promoted = promo.where("promotion = 'Y' AND yearweek IS NOT NULL AND product IS NOT NULL")
    return promoted.groupBy("regionid", "yearweek").agg(F.collect_set("product").alias("products")).select("products")


def promoted_together(baskets: DataFrame, min_support: float = 0.0002) -> DataFrame:
    """Sets of two or more products that stand together in many baskets.

    Returns every set, of any size, in at least ``min_support`` of all baskets:
    its ``products`` in order, ``n_baskets``, their share ``support``, and
    ``lift``, the support over what independent products would have.  The search
    deals the baskets out by product and grows a prefix tree per task.
    ``baskets`` is read several times; callers store it first.
    """
    n = baskets.count()
    found = FPGrowth(itemsCol="products", minSupport=min_support).fit(baskets).freqItemsets
    sets = found.select(F.array_sort("items").alias("products"), F.col("freq").alias("n_baskets"))
    single = sets.where(F.size("products") == 1).select(
        F.element_at("products", 1).alias("product"), (F.col("n_baskets") / n).alias("own_support")
    )
    # Every product of a frequent set is frequent itself, so each has a support.
    expected = (
        sets.where(F.size("products") > 1)
        .select("products", "n_baskets", F.explode("products").alias("product"))
        .join(single, "product")
        .groupBy("products", "n_baskets")
        .agg(F.sort_array(F.collect_list("own_support")).alias("supports"))
    )
    support = F.col("n_baskets") / n
    chance = F.aggregate("supports", F.lit(1.0), lambda product, x: product * x)
    return expected.select("products", "n_baskets", support.alias("support"), (support / chance).alias("lift"))
