"""Batch jobs over the stored offers and shops.

Each job takes a session and the folder holding the stored tables, reads what
it needs with explicit schemas and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.operators import offers as ops
from pricebands.operators.ranges import product_price_ranges
from pricebands.plans.context import Tables


def current_offers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rekey the stored offers on id alone and write the rekeyed table."""
    t = Tables(spark, base_dir, "current_offers")
    return t.workspace.write(t.current_offers(), "offers")


def offers_with_shop_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current offers with their shop's certification (NULL: unknown shop)."""
    t = Tables(spark, base_dir, "offers_with_shop")
    return ops.offers_with_shop(t.current_offers(), t.shops).select(
        "id", "product_id", "shop_id", "price", "in_stock", "buyable", "certified_shop")


def price_type_membership_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (offer, price type) pair of the current offers."""
    t = Tables(spark, base_dir, "price_type_membership")
    return ops.price_type_membership(t.current_offers(), t.shops).select(
        "id", "price_type", "product_id", "price")


def product_price_ranges_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest and highest price per product and price type, from scratch."""
    t = Tables(spark, base_dir, "product_price_ranges")
    return product_price_ranges(t.current_offers(), t.shops)


def shop_in_stock_offers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-stock offers of the certified shops."""
    t = Tables(spark, base_dir, "shop_in_stock_offers")
    certified = t.shops.where(F.col("certified")).select(F.col("id").alias("shop_id"))
    return ops.shop_in_stock_offers(t.current_offers(), certified).select(
        "id", "shop_id", "product_id", "price", "country_code", "currency_code")


def tag_platform_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales platform of every current offer's country."""
    t = Tables(spark, base_dir, "tag_platform")
    return ops.tag_platform(t.current_offers())


# DuckDB statements of the jobs above, over views named after the tables.
OFFERS_WITH_SHOP_SQL = f"""
WITH cur AS ({ops.CURRENT_OFFERS_SQL})
SELECT cur.id, cur.product_id, cur.shop_id, cur.price, cur.in_stock, cur.buyable,
       s.certified AS certified_shop
FROM cur LEFT JOIN shops s ON s.id = cur.shop_id
"""

SHOP_IN_STOCK_OFFERS_SQL = f"""
WITH cur AS ({ops.CURRENT_OFFERS_SQL})
SELECT id, shop_id, product_id, price, country_code, currency_code FROM cur
WHERE in_stock AND shop_id IN (SELECT id FROM shops WHERE certified)
"""

TAG_PLATFORM_SQL = f"""
WITH cur AS ({ops.CURRENT_OFFERS_SQL})
SELECT id, country_code,
       CASE WHEN country_code IN ('CZ', 'SK') THEN 'heu'
            WHEN country_code IN ('BG', 'HU', 'RO') THEN 'ocs'
            WHEN country_code IN ('BA', 'HR', 'RS', 'SI') THEN 'cen' END AS platform
FROM cur
"""

PRICE_TYPE_MEMBERSHIP_SQL = f"""
SELECT id, price_type, product_id, price FROM ({ops.PRICE_TYPE_MEMBERSHIP_SQL})
"""
