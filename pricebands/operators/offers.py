"""Operators over the offers table: rekeying, shop lookup, price types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebands.config import ALL_OFFERS, IN_STOCK, IN_STOCK_CERTIFIED, MARKETPLACE
from pricebands.functions.columns import platform_of
from pricebands.schemas import OFFER_COLUMNS


# DuckDB statement of current_offers over a view named offers.
CURRENT_OFFERS_SQL = """
SELECT * FROM offers
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY version DESC, updated_at DESC, product_id DESC) = 1
"""

# DuckDB statement of the (offer, price type) pairs of the current offers.
PRICE_TYPE_MEMBERSHIP_SQL = f"""
WITH cur AS ({CURRENT_OFFERS_SQL}),
o AS (
    SELECT cur.*, s.certified AS certified_shop
    FROM cur LEFT JOIN shops s ON s.id = cur.shop_id
)
SELECT id, 'ALL_OFFERS' AS price_type, product_id, price, country_code, currency_code FROM o
UNION ALL
SELECT id, 'MARKETPLACE', product_id, price, country_code, currency_code FROM o
WHERE coalesce(buyable, false)
UNION ALL
SELECT id, 'IN_STOCK', product_id, price, country_code, currency_code FROM o
WHERE coalesce(in_stock, false)
UNION ALL
SELECT id, 'IN_STOCK_CERTIFIED', product_id, price, country_code, currency_code FROM o
WHERE coalesce(in_stock, false) AND coalesce(certified_shop, false)
"""


def current_offers(offers: DataFrame) -> DataFrame:
    """One row per offer id: the newest stored row.

    Older stores key offers on (product, id), so an offer that moved product
    left its old row behind. The newest row wins by version, then updated_at,
    then product_id. Written as a max over a struct so the choice is made by a
    partial aggregation before the shuffle, which stays cheap when one id has
    many copies.
    """
    order = ["version", "updated_at", "product_id"]
    rest = [c for c in OFFER_COLUMNS if c not in order and c != "id"]
    newest = F.max(F.struct(*order, *rest)).alias("row")
    return (offers.groupBy("id").agg(newest)
            .select("id", *[F.col(f"row.{c}").alias(c) for c in OFFER_COLUMNS if c != "id"])
            .select(OFFER_COLUMNS))


def with_certification(rows: DataFrame, shop_id: str, shops: DataFrame, name: str) -> DataFrame:
    """Add ``name``: whether the shop in ``shop_id`` is certified, NULL when unknown.

    A left join on the shop. Adaptive execution turns it into a broadcast join
    when the shops side measures small, and splits the hot shop's partition
    when it does not. Where ``shops`` holds versions (columns since and until),
    the one in force in the row's ``batch`` counts.
    """
    period = [c for c in ("since", "until") if c in shops.columns]
    certs = shops.select(F.col("id").alias("_shop"), F.col("certified").alias(name),
                         *[F.col(c).alias(f"_{c}") for c in period])
    match = F.col(shop_id) == F.col("_shop")
    if period:
        match = match & (F.col("batch") >= F.col("_since")) & (F.col("batch") < F.col("_until"))
    return rows.join(certs, match, "left").drop("_shop", "_since", "_until")


def offers_with_shop(offers: DataFrame, shops: DataFrame) -> DataFrame:
    """Offers plus ``certified_shop``: NULL when the shop is unknown."""
    return with_certification(offers, "shop_id", shops, "certified_shop")


def price_types_column(in_stock, buyable, certified):
    """Array of the price types an offer counts toward (NULL counts as false)."""
    in_stock = F.coalesce(in_stock, F.lit(False))
    buyable = F.coalesce(buyable, F.lit(False))
    certified = F.coalesce(certified, F.lit(False))
    return F.array_compact(F.array(
        F.lit(ALL_OFFERS),
        F.when(buyable, F.lit(MARKETPLACE)),
        F.when(in_stock, F.lit(IN_STOCK)),
        F.when(in_stock & certified, F.lit(IN_STOCK_CERTIFIED)),
    ))


def price_type_membership(offers: DataFrame, shops: DataFrame,
                          keep: tuple[str, ...] = ("product_id", "price")) -> DataFrame:
    """One row per (offer id, price type) the offer counts toward."""
    joined = offers_with_shop(offers, shops)
    return joined.select(
        "id",
        F.explode(price_types_column(F.col("in_stock"), F.col("buyable"),
                                     F.col("certified_shop"))).alias("price_type"),
        *keep)


def shop_in_stock_offers(offers: DataFrame, shop_ids: DataFrame) -> DataFrame:
    """In-stock offers of the given shops (``shop_ids`` has a shop_id column)."""
    return (offers.where(F.col("in_stock"))
            .join(shop_ids.select("shop_id").distinct(), "shop_id", "left_semi"))


def tag_platform(offers: DataFrame) -> DataFrame:
    return offers.select("id", "country_code", platform_of(F.col("country_code")).alias("platform"))
