"""Balances over a calendar of months.

Movements are summed per key and month first, which leaves a handful of rows for each key however
many movements a hot product or account has; balances follow from those few without a sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import terms as T
from shelfwise.functions.nested import unnest
from shelfwise.operators.inventory import unique_moves
from shelfwise.params import Params

AMOUNT = "decimal(28,4)"


def month_of(date: Column) -> Column:
    return F.trunc(date, "month")


def summed(items: Column, value) -> Column:
    """Sum of ``value`` over a small array of structs."""
    return F.aggregate(items, F.lit(0).cast("decimal(38,4)"), lambda total, x: (total + value(x)).cast("decimal(38,4)"))


def months(first: dt.date, last: dt.date) -> Column:
    """First days of all months from that of ``first`` to that of ``last``."""
    return F.sequence(F.lit(first.replace(day=1)), F.lit(last.replace(day=1)), F.expr("INTERVAL 1 MONTH"))


def warehouse_flows(mov: DataFrame, p: Params) -> DataFrame:
    """Units that done moves up to as_of brought into and took out of each warehouse, per product and month."""
    done = unique_moves(mov.where((F.col("state") == "done") & (F.col("effective_date") <= F.lit(p.as_of))))
    units, none = F.coalesce("quantity_in_default_uom", F.lit(0)).cast(AMOUNT), F.lit(0).cast(AMOUNT)
    source, target = F.col("from_warehouse"), F.col("to_warehouse")
    legs = F.array(
        F.when(target.isNotNull(), F.struct(target.alias("warehouse_id"), units.alias("received"), none.alias("issued"))),
        F.when(source.isNotNull(), F.struct(source.alias("warehouse_id"), none.alias("received"), units.alias("issued"))))
    moved = done.where(~source.eqNullSafe(target)).select("product_id", month_of(F.col("effective_date")).alias("month"), F.explode(legs).alias("leg"))
    return moved.where(F.col("leg").isNotNull()).groupBy("product_id", "leg.warehouse_id", "month").agg(
        F.sum("leg.received").cast(AMOUNT).alias("received"), F.sum("leg.issued").cast(AMOUNT).alias("issued"))


def stock_balance_history(cur: DataFrame, mov: DataFrame, prod: DataFrame, p: Params) -> DataFrame:
    """Stock and its value at each month's end, per product and warehouse, rolled back from the snapshot
    taken at the end of as_of by what was received and issued since."""
    early = month_of(F.lit(p.period_start))
    flows = warehouse_flows(mov, p).select("product_id", "warehouse_id", F.when(F.col("month") >= early, F.struct("month", "received", "issued")).alias("flow"))
    stock = cur.select("product_id", "warehouse_id", F.col("quantity_on_hand").alias("stock"))
    held = stock.unionByName(flows, allowMissingColumns=True).groupBy("product_id", "warehouse_id").agg(
        F.coalesce(F.sum("stock"), F.lit(0)).cast(AMOUNT).alias("stock"), F.collect_list("flow").alias("flows"))

    rows = held.select("*", F.explode(months(p.period_start, p.as_of)).alias("month")).withColumn("month_end", F.last_day("month"))
    rows = rows.where(F.col("month_end").between(F.lit(p.period_start), F.lit(p.as_of)))
    own = F.filter("flows", lambda f: f["month"] == F.col("month"))
    later = F.filter("flows", lambda f: f["month"] > F.col("month"))
    balance = (F.col("stock") - summed(later, lambda f: f["received"] - f["issued"])).cast(AMOUNT)

    known = F.filter("costs.cost", lambda c: c.isNotNull())
    mean = F.aggregate(known, F.lit(0).cast("decimal(38,4)"), lambda total, c: (total + c).cast("decimal(38,4)")).cast("double") / F.size(known)
    costs = prod.select(F.col("id").alias("product_id"), F.when(F.size(known) > 0, mean).alias("cost"))
    rows = rows.select("product_id", "warehouse_id", "month_end", summed(own, lambda f: f["received"]).cast(AMOUNT).alias("received"),
                       summed(own, lambda f: f["issued"]).cast(AMOUNT).alias("issued"), balance.alias("balance"))
    return rows.join(costs, "product_id", "left").select(
        "product_id", "warehouse_id", "month_end", "received", "issued", "balance", (F.col("balance").cast("double") * F.col("cost")).alias("value"))


def trial_balance(je: DataFrame, p: Params) -> DataFrame:
    """Opening balance, debits, credits and closing balance (credit minus debit) of each ledger account
    in each month of the period, also where nothing was posted."""
    lines = unnest(je.where((F.col("date") <= F.lit(p.as_of)) & (F.col("state") != "draft")), "lines", ["account_code", "debit", "credit"],
                   keep=[month_of(F.col("date")).alias("month")], outer=False)
    sums = lines.groupBy("account_code", F.greatest("month", F.add_months(month_of(F.lit(p.period_start)), -1)).alias("month")).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(AMOUNT).alias(c) for c in ("debit", "credit")])
    accounts = sums.groupBy("account_code").agg(F.collect_list(F.struct("month", "debit", "credit")).alias("posted"))
    rows = accounts.select("*", F.explode(months(p.period_start, p.as_of)).alias("month"))
    own = F.filter("posted", lambda x: x["month"] == F.col("month"))
    before = F.filter("posted", lambda x: x["month"] < F.col("month"))
    rows = rows.select("account_code", "month", summed(before, lambda x: x["credit"] - x["debit"]).cast(AMOUNT).alias("opening"),
                       summed(own, lambda x: x["debit"]).cast(AMOUNT).alias("debit"), summed(own, lambda x: x["credit"]).cast(AMOUNT).alias("credit"))
    return rows.withColumn("closing", (F.col("opening") + F.col("credit") - F.col("debit")).cast(AMOUNT))
