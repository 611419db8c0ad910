"""Explicit schemas of the stored tables, raw feeds and derived records.

Every read names its schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

SHOPS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("certified", T.BooleanType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("paying", T.BooleanType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("version", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

OFFERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("shop_id", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("version", T.LongType()),
    T.StructField("in_stock", T.BooleanType()),
    T.StructField("availability_version", T.LongType()),
    T.StructField("buyable", T.BooleanType()),
    T.StructField("buyable_version", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

PRODUCT_PRICES = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("price_type", T.StringType()),
    T.StructField("min_price", MONEY),
    T.StructField("max_price", MONEY),
    T.StructField("currency_code", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

BASE_PRICES = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("price_type", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

PRICE_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("old_price", T.DoubleType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "shops": SHOPS,
    "offers": OFFERS,
    "product_prices": PRODUCT_PRICES,
    "base_prices": BASE_PRICES,
    "price_events": PRICE_EVENTS,
    "shop_feed": FEED,
    "offer_feed": FEED,
    "availability_feed": FEED,
    "buyable_feed": FEED,
}

OFFER_COLUMNS = [f.name for f in OFFERS.fields]
SHOP_COLUMNS = [f.name for f in SHOPS.fields]
PRICE_COLUMNS = [f.name for f in PRODUCT_PRICES.fields]

# A derived price event as the ingest stages emit it (money kept exact).
EVENT_COLUMNS = ["product_id", "type", "action", "price", "old_price",
                 "country_code", "currency_code"]

# One price of a published product document.
DOCUMENT_PRICE = T.StructType([
    T.StructField("min", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
    T.StructField("price_drop", T.DoubleType()),
    T.StructField("type", T.StringType()),
])

PRICE_DOCUMENT = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("prices", T.ArrayType(DOCUMENT_PRICE)),
    T.StructField("version", T.LongType()),
    T.StructField("action", T.StringType()),
])
