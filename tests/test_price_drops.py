"""Drops below the base price over small made-up offers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pricebands.operators.ranges import price_documents, price_drops
from pricebands.schemas import OFFERS, SHOPS

T0 = dt.datetime(2026, 11, 30)


def offer(name, product, shop, price, in_stock=None):
    return (name, product, shop, "CZ", "CZK", Decimal(price), 1, in_stock, 1, None, -1, T0, T0)


def test_drop_counts_shops_at_the_lowest_price(spark):
    offers = spark.createDataFrame([
        offer("a", "p", "s1", "87.50", in_stock=True), offer("b", "p", "s1", "87.50"),
        offer("c", "p", "s2", "87.50"), offer("d", "p", "s3", "99.00"),
        offer("e", "q", "s1", "100.00"), offer("f", "r", "s1", "0.01"),
        offer("g", "t", "s1", "99.51")], OFFERS)
    base = spark.createDataFrame([
        ("p", "ALL_OFFERS", Decimal("100.00")), ("p", "MARKETPLACE", Decimal("500.00")),
        ("q", "ALL_OFFERS", Decimal("100.00")), ("r", "ALL_OFFERS", Decimal("0.00")),
        ("t", "ALL_OFFERS", Decimal("100.00")), ("unknown", "ALL_OFFERS", Decimal("9.00"))],
        "product_id string, price_type string, price decimal(12,2)")
    ranges = price_drops(offers, spark.createDataFrame([], SHOPS), base)
    docs = {row.product_id: {price.type: price.price_drop for price in row.prices}
            for row in price_documents(ranges, 7, price_drop=F.col("price_drop")).collect()}
    assert set(docs) == {"p", "q", "r", "t"}
    assert tuple(docs["p"]["ALL_OFFERS"]) == (13, 100.0, 2)  # 12.5 rounds up
    assert docs["p"]["IN_STOCK"] is None  # no base price of that type
    assert docs["q"]["ALL_OFFERS"] is None and docs["r"]["ALL_OFFERS"] is None
    assert tuple(docs["t"]["ALL_OFFERS"]) == (0, 100.0, 1)  # 0.49 rounds down
