"""Load jobs over a small made-up history folder."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pricebands.plans import load_jobs
from pricebands.schemas import BASE_PRICES, PRODUCT_PRICES

DAY = dt.date(2026, 11, 30)
T0 = dt.datetime(2026, 11, 30, 8, 0)


def uid(n: int) -> str:
    return f"00000000-0000-0000-0000-{n:012d}"


def row(day, product, price_type, lo, hi, at=T0):
    return (day, uid(product), "CZ", price_type, Decimal(lo), Decimal(hi), "CZK", at)


@pytest.fixture()
def folder(spark, tmp_path):
    spark.createDataFrame([row(DAY, 1, "ALL_OFFERS", "1.00", "5.00"),
                           row(DAY, 2, "ALL_OFFERS", "2.00", "2.00")], PRODUCT_PRICES) \
        .write.parquet(str(tmp_path / "product_prices.parquet"))
    spark.createDataFrame([(uid(1), "ALL_OFFERS", Decimal("4.00"), T0, T0)], BASE_PRICES) \
        .write.parquet(str(tmp_path / "base_prices.parquet"))
    return str(tmp_path)


def test_bulk_insert_appends_a_new_day(spark, folder):
    nxt = DAY + dt.timedelta(days=1)
    rows = spark.createDataFrame([row(nxt, 1, "ALL_OFFERS", "1.00", "1.00"),
                                  row(nxt, 1, "IN_STOCK", "1.00", "1.00")], PRODUCT_PRICES)
    out = load_jobs.bulk_insert(spark, folder, rows)
    assert sorted(r["price_type"] for r in out.collect()) == ["ALL_OFFERS", "IN_STOCK"]


def test_bulk_insert_fails_on_a_repeated_or_stored_key(spark, folder):
    nxt = DAY + dt.timedelta(days=1)
    twice = spark.createDataFrame([row(nxt, 1, "ALL_OFFERS", "1.00", "1.00")] * 2, PRODUCT_PRICES)
    with pytest.raises(load_jobs.DuplicateKeyError):
        load_jobs.bulk_insert(spark, folder, twice)
    stored = spark.createDataFrame([row(DAY, 2, "ALL_OFFERS", "3.00", "3.00")], PRODUCT_PRICES)
    with pytest.raises(load_jobs.DuplicateKeyError):
        load_jobs.bulk_insert(spark, folder, stored)


def test_merge_takes_only_strictly_newer_rows(spark, folder):
    rows = spark.createDataFrame([row(DAY, 1, "ALL_OFFERS", "9.00", "9.00", T0),
                                  row(DAY, 2, "ALL_OFFERS", "7.00", "8.00", T0 + dt.timedelta(hours=1)),
                                  row(DAY, 3, "ALL_OFFERS", "6.00", "6.00")], PRODUCT_PRICES)
    out = {r["product_id"][-1]: (float(r["min_price"]), float(r["max_price"]))
           for r in load_jobs.merge_day_prices(spark, folder, rows).collect()}
    assert out == {"1": (1.0, 5.0), "2": (7.0, 8.0), "3": (6.0, 6.0)}


def test_delete_returns_only_keys_that_existed(spark, folder):
    keys = spark.createDataFrame([(uid(1), "ALL_OFFERS"), (uid(9), "ALL_OFFERS"),
                                  (uid(1), "IN_STOCK")], "product_id string, price_type string")
    removed = load_jobs.delete_day_prices(spark, folder, keys)
    assert [(r["product_id"][-1], r["price_type"]) for r in removed.collect()] == [("1", "ALL_OFFERS")]


def test_base_prices_keep_created_at(spark, folder):
    at = dt.datetime(2026, 12, 1)
    rows = spark.createDataFrame([(uid(1), "ALL_OFFERS", Decimal("3.00")),
                                  (uid(2), "ALL_OFFERS", Decimal("2.00"))],
                                 "product_id string, price_type string, price decimal(12,2)")
    out = {r["product_id"][-1]: r for r in
           load_jobs.load_base_prices(spark, folder, rows, at).collect()}
    assert out["1"]["price"] == Decimal("3.00") and out["1"]["created_at"] == T0
    assert out["1"]["updated_at"] == at and out["2"]["created_at"] == at
