"""The price history as periods: every day comes back, and later days prolong periods.

All prices are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from helpers import assert_same_rows, duck

from pricebands.schemas import PRICE_COLUMNS, PRODUCT_PRICES
from pricebands.session import new_run_dir
from pricebands.sources.day_periods import HISTORY_PERIODS_SQL, PeriodHistory, history_periods
from pricebands.sources.tables import Workspace

T0 = dt.datetime(2026, 11, 30)


def day(n):
    return dt.date(2026, 12, n)


def price(on, product, low, country="CZ"):
    return (day(on), product, country, "ALL_OFFERS", Decimal(low), Decimal(9), "CZK", T0)


@pytest.fixture()
def workspace(spark):
    return Workspace(spark, new_run_dir(spark, "day_periods"))


def rows(df):
    return sorted((tuple(r) for r in df.select(PRICE_COLUMNS).collect()), key=str)


def spans(history):
    return sorted((r.product_id, int(r.min_price), r.first_day.day, r.last_day.day)
                  for r in history.periods().collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_days_come_back_row_for_row(spark, data_root, workspace, folder):
    stored = spark.read.parquet(f"{data_root}/{folder}/product_prices.parquet").select(PRICE_COLUMNS)
    assert_same_rows(history_periods(stored), duck(f"{data_root}/{folder}"), HISTORY_PERIODS_SQL)
    history = PeriodHistory.of(workspace, stored)
    assert rows(history.read()) == rows(stored)


def test_added_days_prolong_equal_rows_only(spark, workspace):
    by_day = {
        1: [price(1, "a", 5), price(1, "b", 5), price(1, "b", 5), price(1, "c", 5, None)],
        2: [price(2, "a", 5), price(2, "b", 5), price(2, "c", 5, None)],
        3: [price(3, "a", 4), price(3, "b", 5), price(3, "b", 5)],
        # Day 4 has no rows, so all periods end before it.
        4: [], 5: [price(5, "a", 4), price(5, "b", 5)]}
    frames = {n: spark.createDataFrame(some, PRODUCT_PRICES) for n, some in by_day.items()}
    history = PeriodHistory.of(workspace, frames[1])
    for n in range(2, 6):
        history.add_day(day(n), frames[n])
    assert spans(history) == [("a", 4, 3, 3), ("a", 4, 5, 5), ("a", 5, 1, 2), ("b", 5, 1, 1),
                              ("b", 5, 1, 3), ("b", 5, 3, 3), ("b", 5, 5, 5), ("c", 5, 1, 2)]
    for n, frame in frames.items():
        assert rows(history.read_day(day(n))) == rows(frame)
    with pytest.raises(ValueError, match="not after"):
        history.add_day(day(5), frames[5])

    history.expire(day(2))
    assert spans(history) == [("a", 4, 3, 3), ("a", 4, 5, 5), ("b", 5, 3, 3), ("b", 5, 3, 3),
                              ("b", 5, 5, 5)]
    assert rows(history.read_day(day(2))) == []
    assert rows(history.read()) == rows(frames[3].unionAll(frames[5]))
