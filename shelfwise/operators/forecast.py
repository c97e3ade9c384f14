"""What customers will buy: weekly demand per product code, and who will buy again.

Both models are learned inside Spark from the orders up to a date, by holding back the last weeks
before it: a candidate is fitted on the earlier history and judged on what was held back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import terms as T
from shelfwise.functions.text import trim_ws
from shelfwise.operators.sales import order_lines
from shelfwise.params import Params

HISTORY_WEEKS = 52
#: Weekly weights of older demand: what is sold k weeks ago counts decay ** k.
DECAYS = (1.0, 0.98, 0.95, 0.9, 0.8)


def daily_demand(so: DataFrame, p: Params, since: dt.date, until: dt.date) -> DataFrame:
    """Units sold per trimmed product code and day."""
    lines = order_lines(so, p, ["order_date", "state"], ["line_type", "product_code", "quantity"], outer=False, since=since, until=until)
    lines = lines.where(T.sold(F.col("line_type"), F.col("state"), F.col("product_code"), p))
    return lines.groupBy(trim_ws(F.col("product_code")).alias("product_code"), "order_date").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"))


def demand_forecast(so: DataFrame, p: Params, weeks: int = 8) -> DataFrame:
    """Expected units per week for the ``weeks`` weeks after as_of, for each product code sold in the year before.

    A code's level is its mean weekly demand, older weeks counting less. How much less, and how far the
    level is to be drawn towards that of all products (codes that sell little tell little), is
    learned by forecasting the last ``weeks`` weeks from those before: a straight line from level to
    demand is fitted for each decay, and the one with the least squared error is used."""
    days = daily_demand(so, p, p.as_of - dt.timedelta(days=7 * HISTORY_WEEKS - 1), p.as_of)
    age = F.floor(F.datediff(F.lit(p.as_of), F.col("order_date")) / 7)

    def level(decay: float, since: int) -> F.Column:
        weight = F.when(age >= since, F.pow(F.lit(decay), age - since)).otherwise(0.0)
        return F.sum(weight * F.col("units")) / sum(decay**k for k in range(HISTORY_WEEKS - since))

    recent = F.sum(F.when(age < weeks, F.col("units")).otherwise(0.0)) / weeks
    codes = days.groupBy("product_code").agg(
        recent.alias("recent"),
        F.array(*[level(d, weeks) for d in DECAYS]).alias("before"),
        F.array(*[level(d, 0) for d in DECAYS]).alias("now"))

    pairs = codes.select("recent", F.posexplode("before").alias("decay", "level"))
    lines = pairs.groupBy("decay").agg(
        F.regr_slope("recent", "level").alias("slope"), F.regr_intercept("recent", "level").alias("intercept"),
        (F.regr_syy("recent", "level") * (1 - F.coalesce(F.regr_r2("recent", "level"), F.lit(0.0)))).alias("error"))
    usable = lines.where((F.col("slope") > 0) & F.col("error").isNotNull())
    best = usable.select(F.min_by(F.struct("decay", "slope", "intercept"), F.struct("error", "decay"))).scalar()
    line = codes.withColumn("best", best)
    now = F.coalesce(F.element_at("now", F.col("best.decay") + 1) * F.col("best.slope") + F.col("best.intercept"), F.element_at("now", 1))
    week = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))
    return line.select("product_code", week.alias("k"), F.greatest(now, F.lit(0.0)).alias("forecast")).select(
        "product_code", F.date_add(F.lit(p.as_of + dt.timedelta(days=1)), (F.col("k") * 7).cast("int")).alias("week_start"), "forecast")


def demand_backtest(so: DataFrame, p: Params, weeks: int = 8) -> DataFrame:
    """How well :func:`demand_forecast` would have done ``weeks`` weeks before as_of, per week: units
    forecast and sold, and the squared error beside that of repeating the mean week of the 91 days before."""
    past = replace(p, as_of=p.as_of - dt.timedelta(days=7 * weeks))
    start = past.as_of + dt.timedelta(days=1)
    week = F.date_add(F.lit(start), (F.floor(F.datediff("order_date", F.lit(start)) / 7) * 7).cast("int"))
    sold = daily_demand(so, p, start, p.as_of).groupBy("product_code", week.alias("week_start")).agg(F.sum("units").alias("sold"))
    plain = daily_demand(so, p, past.as_of - dt.timedelta(days=90), past.as_of).groupBy("product_code").agg((F.sum("units") / 13).alias("plain"))
    rows = demand_forecast(so, past, weeks).join(sold, ["product_code", "week_start"], "left").join(plain, "product_code", "left")
    rows = rows.fillna(0.0, ["sold", "plain"])
    return rows.groupBy("week_start").agg(
        F.sum("forecast").alias("forecast"), F.sum("sold").alias("sold"),
        F.sum(F.pow(F.col("forecast") - F.col("sold"), 2)).alias("squared_error"),
        F.sum(F.pow(F.col("plain") - F.col("sold"), 2)).alias("plain_squared_error"))


HORIZON_DAYS = 90
#: Days before as_of at which the past is looked at as if it were today; 0 is today.
ORIGINS = (0, 90, 180, 270)
#: A group of past customers counts beside this many average ones, so small groups say little.
PRIOR_CUSTOMERS = 50


def repurchase_forecast(so: DataFrame, p: Params) -> DataFrame:
    """How probably each customer of the last 364 days buys again within 90 days.

    Customers are grouped by how often and how lately they bought. The share of each group that did buy
    again is counted at three earlier dates, all of whose 90 days lie before as_of, and small groups
    are drawn towards the average."""
    since = p.as_of - dt.timedelta(days=364 + max(ORIGINS))
    lines = order_lines(so, p, ["id", "customer_id", "order_date", "state"], ["line_type", "product_code"], outer=False, since=since)
    sold = T.sold(F.col("line_type"), F.col("state"), F.col("product_code"), p)
    orders = lines.where(sold & F.col("customer_id").isNotNull()).select("id", "customer_id", "order_date").distinct()

    origin = F.explode(F.array(*[F.lit(o) for o in ORIGINS])).alias("origin")
    seen = orders.select("customer_id", origin, F.datediff(F.lit(p.as_of), "order_date").alias("age"))
    seen = seen.withColumn("age", F.col("age") - F.col("origin")).where(F.col("age").between(-HORIZON_DAYS, 363))
    customers = seen.groupBy("customer_id", "origin").agg(
        F.count_if(F.col("age") >= 0).alias("orders"), F.min(F.when(F.col("age") >= 0, F.col("age"))).alias("last"),
        F.max((F.col("age") < 0).cast("int")).alias("again")).where("orders > 0")

    def step(value: Column, *limits: int) -> Column:
        return sum(((value > limit).cast("int") for limit in limits), F.lit(0))

    customers = customers.withColumn("often", step(F.col("orders"), 1, 2, 3, 5, 10)).withColumn("lately", step(F.col("last"), 30, 90, 180))
    past = customers.where("origin > 0")
    average = F.coalesce(past.select(F.avg("again")).scalar(), F.lit(0.5))
    groups = past.groupBy("often", "lately").agg(F.sum("again").alias("bought"), F.count(F.lit(1)).alias("n"))
    now = customers.where("origin = 0").join(groups, ["often", "lately"], "left").fillna(0, ["bought", "n"])
    return now.select("customer_id", "orders", ((F.col("bought") + average * PRIOR_CUSTOMERS) / (F.col("n") + PRIOR_CUSTOMERS)).alias("probability"))
