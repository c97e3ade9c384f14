"""Customers over time, and what they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import terms as T
from shelfwise.functions.text import trim_ws
from shelfwise.operators.sales import order_lines
from shelfwise.params import Params


def customer_cohorts(so: DataFrame, p: Params) -> DataFrame:
    """Customers by the month of their first purchase: how many bought again in each later month, and for how much.

    Lines are summed per customer and month first, so a customer with a tenth of all orders is a few
    dozen rows in everything that follows."""
    lines = order_lines(so, p, ["customer_id", "order_date", "state"], ["line_type", "product_code", "quantity", "list_price"],
                        outer=False, since=False)
    lines = lines.where(T.sold(F.col("line_type"), F.col("state"), F.col("product_code"), p) & F.col("customer_id").isNotNull())
    months = lines.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.sum(T.gross(F.col("quantity"), F.col("list_price"))).alias("gross"))
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))

    def months_between(later: F.Column) -> F.Column:
        return F.months_between(later, "cohort_month").cast("int")

    cells = months.groupBy("cohort_month", months_between(F.col("month")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("gross").alias("gross"))
    every = cells.where("months_since = 0").select(
        "cohort_month", F.col("active_customers").alias("customers"),
        F.explode(F.sequence(F.lit(0), months_between(F.lit(p.month_start)))).alias("months_since"))
    active = F.coalesce("active_customers", F.lit(0)).alias("active_customers")
    return every.join(cells, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "customers", active, F.coalesce("gross", F.lit(0)).cast("decimal(28,4)").alias("gross_sales"),
        (F.coalesce("active_customers", F.lit(0)) / F.col("customers")).alias("retention"))


def products_bought_together(so: DataFrame, p: Params) -> DataFrame:
    """Pairs of product codes that stand in one order, with how much more often than by chance.

    An order is reduced to its set of codes before pairs are formed."""
    lines = order_lines(so, p, ["id", "state"], ["line_type", "product_code"], outer=False)
    lines = lines.where(T.sold(F.col("line_type"), F.col("state"), F.col("product_code"), p))
    lines = lines.select("id", trim_ws(F.col("product_code")).alias("code")).where("code != ''")
    baskets = lines.groupBy("id").agg(F.array_sort(F.collect_set("code")).alias("codes"))
    codes = baskets.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("orders"))
    first = baskets.select("codes", F.posexplode("codes").alias("at", "product_a"))
    pairs = first.select("product_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    both = pairs.join(codes.toDF("product_a", "orders_a"), "product_a").join(codes.toDF("product_b", "orders_b"), "product_b")
    together, a, b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    return both.withColumn("n", baskets.select(F.count(F.lit(1))).scalar()).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", (together / a).alias("confidence_a"),
        (together / b).alias("confidence_b"), (together * F.col("n") / (a * b)).alias("lift"))
