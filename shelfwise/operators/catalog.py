"""Product catalogue reports: descriptive product rows, price averages, the item master and
the attribute tables (long, slotted, pivoted and dense).

The catalogue is keyed by product id, but product codes are shared by several
rows and may be padded with white space. Codes are resolved with the grouped
counts of :mod:`shelfwise.functions.codes` (aggregated map-side, joined back),
never with a window over one code, so a code carried by a third of the
catalogue does not land in one task.

Per-product arithmetic over the price and listing arrays runs row by row with
higher-order functions, so it costs no shuffle. Only the pivots collect
anything to the driver: their column names, which come from the attribute
vocabulary, which a pivot has to know beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from shelfwise.functions import terms as T
from shelfwise.functions.codes import keep_single_id_or_active, keep_unique_or_active
from shelfwise.functions.nested import array_mean, fan_out, unnest
from shelfwise.functions.text import clean_attribute_name, trim_ws
from shelfwise.params import Params

BLANK = "(Blank)"  # shown for an attribute whose value (or name) is missing

DESCRIPTIVE = ["id", "code", "variant_name", "template_name", "template_code", "category_name",
               "category_root_name", "brand_name", "product_type", "active", "sellable", "purchasable"]


def _merch_only(prod: DataFrame, p: Params, merch_only: bool) -> DataFrame:
    return prod.where(T.merch(F.col("category_root_name"), p)) if merch_only else prod


def product_dim(prod: DataFrame, p: Params, merch_only: bool = False, with_prices: bool = False) -> DataFrame:
    """Distinct descriptive product rows; with ``with_prices`` one row per cost x list price
    (an empty array contributes one NULL), else the price columns are NULL."""
    src = _merch_only(prod, p, merch_only)
    if not with_prices:
        return src.select(*DESCRIPTIVE, F.lit(None).cast("decimal(18,4)").alias("cost"),
                          F.lit(None).cast("decimal(18,4)").alias("list_price")).distinct()
    rows = (src.select(*DESCRIPTIVE, F.explode_outer("costs.cost").alias("cost"), "list_prices")
            .select(*DESCRIPTIVE, "cost", F.explode_outer("list_prices.list_price").alias("list_price")))
    return rows.distinct()


def priced_rows(prod: DataFrame) -> DataFrame:
    """Product x cost x list price rows with the trimmed code; rows with neither price dropped."""
    rows = (prod.select("id", trim_ws(F.col("code")).alias("trimmed_code"), "variant_name", "category_name",
                        "category_root_name", "brand_name", "active",
                        F.explode_outer("costs.cost").alias("cost"), "list_prices")
            .select("*", F.explode_outer("list_prices.list_price").alias("list_price")).drop("list_prices"))
    return rows.where(F.col("cost").isNotNull() | F.col("list_price").isNotNull())


def product_dim_dedup_ids(prod: DataFrame) -> DataFrame:
    """Priced product rows, keeping a trimmed code's rows only if one product id uses it or the
    product is active."""
    kept = keep_single_id_or_active(priced_rows(prod), "trimmed_code")
    return kept.select("id", "trimmed_code", "variant_name", "category_name", "category_root_name",
                       "brand_name", "active", "cost", "list_price").distinct()


def product_avg_prices(prod: DataFrame) -> DataFrame:
    """Per product: mean cost, mean list price and summed listing cutback over the product's
    cost x list price x listing rows, then shared codes resolved by row count.

    The means are those of the arrays themselves (every element is repeated
    equally often), but the cutback sum is inflated by the number of costs and
    prices, as the fan-out implies: two costs, one price and one listing of 5
    give 10. It is computed per row from the array sizes, without exploding.
    """
    cutbacks = F.aggregate(
        F.col("listings.inventory_level_cutback_value"), F.struct(F.lit(0).cast("decimal(28,4)").alias("s"),
                                                                  F.lit(False).alias("any")),
        lambda acc, x: F.when(x.isNull(), acc).otherwise(
            F.struct((acc["s"] + x).cast("decimal(28,4)").alias("s"), F.lit(True).alias("any"))),
        lambda acc: F.when(acc["any"], acc["s"]))
    repeat = fan_out(F.col("costs")) * fan_out(F.col("list_prices"))
    rows = prod.select(
        "id", trim_ws(F.col("code")).alias("product_code"), "variant_name", "template_name", "template_code",
        "category_name", "brand_name", "product_type", "active", "sellable", "purchasable", "is_gift_card",
        array_mean(F.col("costs.cost")).alias("cost_price"),
        array_mean(F.col("list_prices.list_price")).alias("list_price"),
        (cutbacks * repeat.cast("decimal(20,0)")).cast("decimal(28,4)").alias("cutback_value"),
    )
    return keep_unique_or_active(rows, "product_code")


def available_by_product(cur: DataFrame) -> DataFrame:
    """Available units per product id over all warehouses."""
    return cur.groupBy("product_id").agg(F.sum("quantity_available").alias("available"))


def product_stock_dim(prod: DataFrame, cur: DataFrame, p: Params) -> DataFrame:
    """Products without the shipping pattern in their code, with mean cost and list price and the
    largest active fixed-quantity or percentage cutback in units (0 when none qualifies)."""
    src = prod.where(T.not_ship(F.col("code"), p))
    avail = available_by_product(cur).withColumnRenamed("product_id", "id")
    joined = src.join(avail, "id", "left")
    units = F.coalesce(F.col("available"), F.lit(0))

    def cut(listing: Column) -> Column:
        value = listing["inventory_level_cutback_value"]
        return F.when(listing["inventory_level_cutback_type"] == "percentage", value * units).otherwise(value)

    qualifying = F.filter("listings", lambda x: (x["state"] == "active") & x["inventory_level_cutback_type"].isin(
        "fixed_quantity", "percentage"))
    largest = F.array_max(F.filter(F.transform(qualifying, lambda x: cut(x).cast("decimal(28,4)")),
                                   lambda v: v.isNotNull()))
    return joined.select(
        "id", "code", "variant_name", "category_name", "active",
        array_mean(F.col("costs.cost")).alias("avg_cost"),
        array_mean(F.col("list_prices.list_price")).alias("avg_list_price"),
        F.coalesce(largest, F.lit(0)).cast("decimal(28,4)").alias("max_cutback"),
    )


def _flag(c: Column) -> Column:
    """A boolean as the text 'True' or 'False'; NULL reads 'False'."""
    return F.when(c, F.lit("True")).otherwise(F.lit("False"))


def product_master(prod: DataFrame) -> DataFrame:
    """One row per trimmed product code for the item master.

    Rows are product x cost x list price x listing; a code survives if it
    occurs on exactly one such row or the row's product is active. Of the
    surviving rows of a code, the one with the lowest product id, then lowest
    cost, list price and channel, is kept. The flags active, sellable,
    purchasable and gift card are written 'True'/'False'.
    """
    rows = (prod.select("id", trim_ws(F.col("code")).alias("product_code"), "variant_name", "template_name",
                        "category_name", "category_root_name", "brand_name", "product_type", "active", "sellable",
                        "purchasable", "is_gift_card", F.explode_outer("costs.cost").alias("cost"),
                        "list_prices", "listings")
            .select("*", F.explode_outer("list_prices.list_price").alias("list_price"))
            .select("*", F.explode_outer("listings").alias("listing"))
            .drop("list_prices", "listings"))
    kept = keep_unique_or_active(rows, "product_code")
    fields = [c for c in kept.columns if c != "product_code"]
    order = F.struct(F.col("id"), F.col("cost").isNull(), F.col("cost"), F.col("list_price").isNull(),
                     F.col("list_price"), F.col("listing.channel_name").isNull(), F.col("listing.channel_name"))
    one = kept.groupBy("product_code").agg(F.min_by(F.struct(*fields), order).alias("r"))

    def r(name: str) -> Column:
        return F.col(f"r.{name}")

    return one.select(
        "product_code", r("id").alias("product_id"), r("variant_name").alias("variant_name"),
        r("template_name").alias("template_name"), r("category_name").alias("category_name"),
        r("category_root_name").alias("category_root_name"), r("brand_name").alias("brand_name"),
        r("product_type").alias("product_type"), r("cost").alias("cost"), r("list_price").alias("list_price"),
        r("listing.channel_name").alias("listing_channel"), r("listing.sku").alias("listing_sku"),
        r("listing.inventory_level_cutback_type").alias("cutback_type"),
        r("listing.inventory_level_cutback_value").alias("cutback_value"),
        _flag(r("active")).alias("active"), _flag(r("sellable")).alias("sellable"),
        _flag(r("purchasable")).alias("purchasable"), _flag(r("is_gift_card")).alias("is_gift_card"),
    )


# --- attributes ----------------------------------------------------------------------------


def attribute_rows(prod: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per product and attribute; a product without attributes gives one NULL row."""
    return unnest(prod, "attributes", ["attribute_name", "value"], keep=keep or ["id", "code"], outer=True)


def attributes_long(prod: DataFrame, dedup: bool = False, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Product attributes with the raw and the cleaned display name.

    ``dedup`` keeps rows whose trimmed code occurs on one attribute row or
    whose product is active; ``exclude`` drops attributes by cleaned name.
    """
    rows = attribute_rows(prod, ["id", "code", "active"])
    if dedup:
        rows = keep_unique_or_active(rows.withColumn("__tc", trim_ws(F.col("code"))), "__tc").drop("__tc")
    out = rows.select("id", "code", "attribute_name", clean_attribute_name(F.col("attribute_name")).alias("clean_name"),
                      "value")
    if exclude:
        out = out.where(F.col("clean_name").isNull() | ~F.col("clean_name").isin(*exclude))
    return out


def _slot_rows(prod: DataFrame) -> DataFrame:
    rows = attribute_rows(prod, ["id", "code", "active"]).select(
        "id", trim_ws(F.col("code")).alias("product_code"), "active", "attribute_name", "value")
    return keep_unique_or_active(rows, "product_code")


def attribute_slots(prod: DataFrame) -> DataFrame:
    """Attribute rows of code-deduplicated products with each name's slot.

    The slot is 'Attribute n', n being the dense rank of the name among all
    distinct names of the kept rows (binary order, from 1); a NULL name is
    'Attribute 0'. The ranks are computed over the distinct names only, a
    table the size of the attribute vocabulary, and joined back.
    """
    kept = _slot_rows(prod)
    names = kept.where(F.col("attribute_name").isNotNull()).select("attribute_name").distinct()
    ranked = names.select("attribute_name",
                          F.dense_rank().over(_by_name()).cast("int").alias("rank"))
    out = kept.join(ranked, "attribute_name", "left")
    rank = F.coalesce(F.col("rank"), F.lit(0)).cast("int")
    return out.select("id", "product_code", "attribute_name", "value",
                      F.concat(F.lit("Attribute "), rank.cast("string")).alias("slot"), rank.alias("rank"))


def _by_name() -> WindowSpec:
    """Order of the distinct attribute names (one small partition: the vocabulary)."""
    return Window.orderBy("attribute_name")


def _names(df: DataFrame, name: str, order: Column) -> list[str]:
    """The distinct values of ``name`` in ``order``; a pivot has to know its columns beforehand."""
    return [row[0] for row in df.select(name, order.alias("__o")).distinct().orderBy("__o", name).collect()]


def attribute_slot_pivot(prod: DataFrame, p: Params, merch_only: bool = False) -> DataFrame:
    """Code-deduplicated products with one column per attribute slot (by rank). A NULL value is
    shown as '(Blank)'; an attribute the product lacks stays NULL. A repeated attribute keeps
    its largest value."""
    slots = attribute_slots(_merch_only(prod, p, merch_only))
    columns = _names(slots, "slot", F.col("rank"))
    value = F.coalesce(F.col("value"), F.lit(BLANK))
    return slots.groupBy("id", "product_code").pivot("slot", columns).agg(F.max(value))


def attribute_name_pivot(prod: DataFrame, p: Params, dedup: bool = False, merch_only: bool = False) -> DataFrame:
    """Products with one column per cleaned attribute name (a NULL name is '(Blank)'), holding the
    largest value of that name; optionally code-deduplicated and merchandise only."""
    rows = attributes_long(_merch_only(prod, p, merch_only), dedup=dedup)
    rows = rows.withColumn("clean_name", F.coalesce(F.col("clean_name"), F.lit(BLANK)))
    columns = _names(rows, "clean_name", F.col("clean_name"))
    return rows.groupBy("id", "code").pivot("clean_name", columns).agg(F.max("value"))


def attributes_dense(prod: DataFrame) -> DataFrame:
    """Every product with every cleaned attribute name, in long form, gaps filled with '(Blank)'.

    The names (the attribute vocabulary) are gathered into one row and set beside each product,
    which then looks up its own attributes for every name with higher-order functions. Product
    ids are unique, so no product row is shuffled.
    """
    cleaned = F.transform("attributes", lambda a: F.struct(
        F.coalesce(clean_attribute_name(a["attribute_name"]), F.lit(BLANK)).alias("n"), a["value"].alias("v")))
    names = unnest(prod, "attributes", ["attribute_name"], outer=False).select(
        F.coalesce(clean_attribute_name(F.col("attribute_name")), F.lit(BLANK)).alias("name"))
    names = names.distinct().agg(F.sort_array(F.collect_list("name")).alias("names"))
    per_name = F.transform("names", lambda n: F.struct(
        n.alias("attribute_name"),
        F.coalesce(F.array_max(F.transform(F.filter("attrs", lambda a: (a["n"] == n) & a["v"].isNotNull()),
                                           lambda a: a["v"])), F.lit(BLANK)).alias("value")))
    return prod.select("id", "code", cleaned.alias("attrs")).join(names).select("id", "code", F.explode(per_name).alias("e")).select(
        "id", "code", F.col("e.attribute_name").alias("attribute_name"), F.col("e.value").alias("value"))


def new_products(prod: DataFrame, p: Params) -> DataFrame:
    """Merchandise products created (UTC day) in the period, keeping a trimmed code only if it
    occurs on one such product or the product is active."""
    return product_dim_dedup(prod, p, rule="rows", new_only=True)


def product_attribute_slots(prod: DataFrame) -> DataFrame:
    """Per product id: its attributes as 'name: value', one column per distinct name, ranked by name
    within the product from 0, and the whole list as text. A repeated name shows its largest
    value, a NULL name is '(Blank)', and there are as many columns as any product needs."""
    name = F.transform("attributes", lambda a: F.coalesce(a["attribute_name"], F.lit(BLANK)))
    named = prod.select("id", "attributes", F.array_sort(F.array_distinct(name)).alias("names"))
    text = F.transform("names", lambda n: F.concat_ws(": ", n, F.coalesce(F.array_max(F.transform(
        F.filter("attributes", lambda a: F.coalesce(a["attribute_name"], F.lit(BLANK)) == n), lambda a: a["value"])), F.lit(BLANK))))
    slots = named.agg(F.max(F.size("names"))).first()[0] or 0
    return named.select("id", text.alias("attrs")).select(
        "id", *[F.get(F.col("attrs"), i).alias(f"attribute_{i}") for i in range(slots)], F.array_join("attrs", "; ").alias("all_attributes"))


def product_dim_dedup(prod: DataFrame, p: Params, rule: str = "rows", new_only: bool = False) -> DataFrame:
    """Product fields with shared codes resolved.

    ``rule="rows"``: merchandise descriptions, keeping a trimmed code that
    occurs on one product or whose product is active. ``rule="ids"``: priced
    rows (product x cost x list price), keeping a trimmed code used by one
    product id or whose product is active. ``new_only`` keeps only products
    created (UTC day) in the period, before the codes are counted.
    """
    src = prod.where(T.utc_date_between(F.col("create_date"), p.period_start, p.period_end)) if new_only else prod
    if rule == "ids":
        return product_dim_dedup_ids(src)
    if rule != "rows":
        raise ValueError(f"unknown rule {rule!r}")
    rows = src.where(T.merch(F.col("category_root_name"), p)).select(
        "id", trim_ws(F.col("code")).alias("trimmed_code"), "variant_name", "template_name", "category_name",
        "category_root_name", "brand_name", "active", "create_date")
    return keep_unique_or_active(rows, "trimmed_code")
