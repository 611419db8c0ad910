"""Price ranges per product and price type, and the documents built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebands.config import ALL_OFFERS
from pricebands.operators.offers import PRICE_TYPE_MEMBERSHIP_SQL, price_type_membership

# DuckDB statement of product_price_ranges over views offers and shops.
PRODUCT_PRICE_RANGES_SQL = f"""
WITH m AS ({PRICE_TYPE_MEMBERSHIP_SQL})
SELECT product_id, price_type, min(price) AS min_price, max(price) AS max_price,
       arg_min(country_code, id) AS country_code, arg_min(currency_code, id) AS currency_code
FROM m GROUP BY product_id, price_type
"""


def product_price_ranges(offers: DataFrame, shops: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """MIN and MAX offer price per (product_id, price_type), and per ``by`` if given.

    ``offers`` must hold one row per offer id. Products or types with no
    qualifying offer get no row. Country and currency come from the
    qualifying offer with the lowest id; prices are compared as stored, with
    no currency conversion. min/max/min-of-struct all combine map-side, so
    the shuffle carries at most one partial row per key and map task even for
    the hottest product.
    """
    members = price_type_membership(
        offers, shops, keep=("product_id", "price", "country_code", "currency_code", *by))
    return (members.groupBy(*by, "product_id", "price_type")
            .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.min(F.struct("id", "country_code", "currency_code")).alias("first"))
            .select(*by, "product_id", "price_type", "min_price", "max_price",
                    F.col("first.country_code").alias("country_code"),
                    F.col("first.currency_code").alias("currency_code")))


def price_drops(offers: DataFrame, shops: DataFrame, base_prices: DataFrame) -> DataFrame:
    """``product_price_ranges`` with how far each lowest price is below its base price.

    ``price_drop`` holds the percentage, rounded half up, the base price and
    the number of shops at the lowest price. It is null without a positive
    base price above the lowest price. Nothing is converted between currencies.
    """
    key = ["product_id", "price_type"]
    members = price_type_membership(offers, shops, keep=("product_id", "price", "shop_id"))
    lowest = (members.groupBy(*key, "price").agg(F.count_distinct("shop_id").alias("n_shops"))
              .groupBy(*key).agg(F.min_by("n_shops", "price").cast("int").alias("n_shops")))
    base = base_prices.select(*key, F.col("price").alias("base"))
    # Whole numbers throughout: a rounded quotient could not be rounded again.
    percentage = F.expr("CAST(100 * (201 * base - 200 * min_price) AS BIGINT)"
                        " DIV CAST(200 * base AS BIGINT)")
    drop = F.struct(percentage.cast("int").alias("percentage"),
                    F.col("base").cast("double").alias("baseline_price"),
                    F.col("n_shops").alias("shop_count"))
    return (product_price_ranges(offers, shops).join(lowest, key).join(base, key, "left")
            .withColumn("price_drop", F.when((F.col("base") > 0) & (F.col("min_price") < F.col("base")),
                                             drop))
            .drop("base", "n_shops"))


def price_documents(day_rows: DataFrame, version, by: tuple[str, ...] = (),
                    price_drop: Column | None = None) -> DataFrame:
    """One document per product that has an ALL_OFFERS row in ``day_rows``.

    ``day_rows`` holds one day of the history, or one state of it for each
    value of ``by``. ``version`` is a value in epoch seconds, or a column of
    ``by``. ``price_drop`` is null unless given. Products without an ALL_OFFERS
    row are dropped here; ``products_without_all_offers`` lists them.
    """
    is_all = F.col("price_type") == ALL_OFFERS
    price = F.struct(F.col("min_price").cast("double").alias("min"),
                     F.col("max_price").cast("double").alias("max"),
                     (F.lit(None).cast("double") if price_drop is None else price_drop)
                     .alias("price_drop"),
                     F.col("price_type").alias("type"))
    docs = (day_rows.groupBy(*by, "product_id")
            .agg(F.max(F.when(is_all, F.struct("country_code", "currency_code"))).alias("all"),
                 F.collect_list(price).alias("prices")))
    return (docs.where(F.col("all").isNotNull())
            .select(*by, "product_id",
                    F.col("all.country_code").alias("country_code"),
                    F.col("all.currency_code").alias("currency_code"),
                    F.array_sort(F.col("prices"), lambda a, b: F.when(a["type"] < b["type"], -1)
                                 .when(a["type"] > b["type"], 1).otherwise(0)).alias("prices"),
                    F.lit(version).cast("bigint").alias("version"),
                    F.lit("update").alias("action")))


def products_without_all_offers(day_rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Products with rows on the day but no ALL_OFFERS row (not publishable)."""
    return (day_rows.groupBy(*by, "product_id")
            .agg(F.count_if(F.col("price_type") == ALL_OFFERS).alias("n_all"))
            .where(F.col("n_all") == 0).select(*by, "product_id"))


def document_changes(held: DataFrame, right: DataFrame) -> DataFrame:
    """What turns the documents that subscribers hold into the right ones.

    New and differing documents are sent whole. A product without a right
    document gets action 'delete' and no prices. The version is not compared.
    """
    content = ["country_code", "currency_code", "prices"]
    sides = [docs.select("product_id", F.struct(*content, "version").alias(name))
             for docs, name in ((right, "right"), (held, "held"))]
    gone = F.col("right").isNull()
    differs = ~F.struct(*[f"right.{c}" for c in content]).eqNullSafe(F.struct(*[f"held.{c}" for c in content]))
    none = F.slice("held.prices", 1, 0)
    return (sides[0].join(sides[1], "product_id", "full").where(gone | F.col("held").isNull() | differs)
            .select("product_id", *[F.coalesce(f"right.{c}", f"held.{c}").alias(c) for c in content[:2]],
                    F.when(gone, none).otherwise(F.col("right.prices")).alias("prices"),
                    (F.when(gone, F.col("held.version")).otherwise(F.col("right.version"))).alias("version"),
                    F.when(gone, F.lit("delete")).otherwise(F.lit("update")).alias("action")))
