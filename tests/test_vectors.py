"""Hand-sized cases for ranges, fold steps, history days and missing flags.

Ids are small integers written as UUIDs; all rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pricebands.config import DELETED, OBSOLETE, UNCHANGED, UPDATED
from pricebands.operators import history
from pricebands.operators.ranges import price_documents, product_price_ranges
from pricebands.schemas import OFFERS, PRODUCT_PRICES, SHOPS

T0 = dt.datetime(2026, 11, 30, 12, 0)


def uid(n: int) -> str:
    return f"00000000-0000-0000-0000-{n:012d}"


def offer(n, product, shop, price, in_stock=None, buyable=None, av=1, bv=1, created=T0):
    return (uid(n), uid(product), uid(shop), "CZ", "CZK", Decimal(price), 1, in_stock, av,
            buyable, bv, created, created)


def shop(n, certified):
    return (uid(n), "CZ", certified, True, True, True, 1, T0, T0)


def test_each_price_type_needs_its_own_flags(spark):
    # One product per rule; every product also has a dear offer without flags.
    certified, plain, unknown = 900, 901, 902
    cases = {1: (certified, None, None, set()), 2: (plain, None, True, {"MARKETPLACE"}),
             3: (plain, True, False, {"IN_STOCK"}), 4: (unknown, True, None, {"IN_STOCK"}),
             5: (certified, True, None, {"IN_STOCK", "IN_STOCK_CERTIFIED"}),
             6: (certified, False, True, {"MARKETPLACE"})}
    rows = []
    for product, (at, in_stock, buyable, _) in cases.items():
        rows += [offer(10 * product, product, at, "12.50", in_stock, buyable),
                 offer(10 * product + 1, product, unknown, "99.00")]
    got = {(r["product_id"], r["price_type"]): (str(r["min_price"]), str(r["max_price"]))
           for r in product_price_ranges(spark.createDataFrame(rows, OFFERS), spark.createDataFrame(
               [shop(certified, True), shop(plain, False)], SHOPS)).collect()}
    assert got == {(uid(product), "ALL_OFFERS"): ("12.50", "99.00") for product in cases} | {
        (uid(product), kind): ("12.50", "12.50")
        for product, (*_, kinds) in cases.items() for kind in kinds}


def test_ranges_take_country_of_lowest_id(spark):
    rows = [offer(5, 1, 1, "3.00"), offer(2, 1, 1, "9.00")]
    rows[1] = rows[1][:3] + ("SK", "EUR") + rows[1][5:]
    out = product_price_ranges(spark.createDataFrame(rows, OFFERS),
                               spark.createDataFrame([], SHOPS)).collect()
    assert [(r["country_code"], r["currency_code"]) for r in out] == [("SK", "EUR")]


# The stored range is 20 to 80 unless a case says otherwise.
UPSERT_RULES = {
    "a price inside the range changes nothing": ((20, 80, 50, 60, 30, 70), (UNCHANGED, 20, 80)),
    "without an old price a bound stays": ((20, 80, 20, None, 30, 70), (UNCHANGED, 20, 80)),
    "a cheaper price lowers the range": ((20, 80, 12.5, None, None, None), (UPDATED, 12.5, 80)),
    "a dearer price raises the range": ((20, 80, 95, None, None, None), (UPDATED, 20, 95)),
    "leaving the lower bound falls back to all offers": (
        (20, 80, 50, 20, 35, None), (UPDATED, 35, 80)),
    "leaving the upper bound falls back to all offers": (
        (20, 80, 50, 80, None, 70), (UPDATED, 20, 70)),
    "leaving a bound with nothing to fall back to is obsolete": (
        (20, 80, 50, 20, None, None), (OBSOLETE, 20, 80)),
}
DELETE_RULES = {
    "a price inside the range changes nothing": ((20, 80, 50, None, 30, 70), (UNCHANGED, 20, 80)),
    "the lower bound falls back to all offers": ((20, 80, 20, None, 35, None), (UPDATED, 35, 80)),
    "the upper bound falls back to all offers": ((20, 80, 80, None, None, 70), (UPDATED, 20, 70)),
    "a range of one price goes with it": ((20, 20, 20, None, None, None), (DELETED, 20, 20)),
}


def _day_rows(spark, rows):
    return spark.createDataFrame(
        [(d, uid(p), "CZ", t, Decimal(lo), Decimal(hi), "CZK", T0) for d, p, t, lo, hi in rows],
        PRODUCT_PRICES)


def test_carry_forward_keeps_next_day_rows(spark):
    d = dt.date(2026, 11, 1)
    n = d + dt.timedelta(days=1)
    today = _day_rows(spark, [(d, 1, "ALL_OFFERS", 1, 1), (d, 2, "ALL_OFFERS", 1, 1)])
    nxt = _day_rows(spark, [(n, 2, "ALL_OFFERS", 2, 2)])
    out = history.carry_forward(today, nxt, n).collect()
    assert sorted((r["product_id"][-1], int(r["min_price"]), r["day"]) for r in out) == [
        ("1", 1, n), ("2", 2, n)]


def test_prices_with_fallback_decides_per_key(spark):
    d = dt.date(2026, 11, 2)
    y = d - dt.timedelta(days=1)
    rows = _day_rows(spark, [(y, 1, "ALL_OFFERS", 1, 1), (y, 1, "IN_STOCK", 3, 3),
                             (d, 1, "ALL_OFFERS", 2, 2)])
    keys = spark.createDataFrame([(uid(1), "ALL_OFFERS"), (uid(1), "IN_STOCK")],
                                 "product_id string, price_type string")
    out = history.prices_with_fallback(rows, keys, d).collect()
    assert sorted((r["price_type"], r["day"]) for r in out) == [("ALL_OFFERS", d), ("IN_STOCK", y)]


def test_sample_keeps_all_at_full_percentage_and_caps(spark):
    d = dt.date(2026, 11, 2)
    rows = _day_rows(spark, [(d, i, "ALL_OFFERS", 1, 1) for i in range(50)])
    assert history.sample_rows(rows, 100.0, None, 1, ["product_id"]).count() == 50
    assert history.sample_rows(rows, 100.0, 7, 1, ["product_id"]).count() == 7
    again = history.sample_rows(rows, 30.0, None, 1, ["product_id"])
    assert sorted(again.collect()) == sorted(
        history.sample_rows(rows.repartition(5), 30.0, None, 1, ["product_id"]).collect())


def test_documents_nest_prices_by_type(spark):
    d = dt.date(2026, 11, 2)
    rows = _day_rows(spark, [(d, 0, "ALL_OFFERS", 1, 2), (d, 1, "ALL_OFFERS", 1, 2),
                             (d, 2, "MARKETPLACE", 3, 4), (d, 2, "ALL_OFFERS", 1, 5),
                             (d, 3, "IN_STOCK", 1, 1)])
    docs = {r["product_id"][-1]: r for r in price_documents(rows, 100).collect()}
    assert sorted(docs) == ["0", "1", "2"]
    assert [p["type"] for p in docs["2"]["prices"]] == ["ALL_OFFERS", "MARKETPLACE"]
    assert docs["2"]["prices"][0]["price_drop"] is None and docs["2"]["action"] == "update"
