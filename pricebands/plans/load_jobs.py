"""Jobs that write given rows into the stored price tables.

Each takes the rows to write as a DataFrame (from an upstream job or a
loader) and the folder of the stored tables, and returns the affected rows
of the table afterwards. The stored history is never edited in place: the
changed day is written as a fresh folder under the job's run folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.operators import history as hist
from pricebands.operators import merge
from pricebands.plans.context import Tables
from pricebands.schemas import BASE_PRICES, PRICE_COLUMNS
from pricebands.sources.tables import PriceHistory

KEY = ["product_id", "price_type"]


class DuplicateKeyError(ValueError):
    """Raised when an append would store a (day, product, type) key twice."""


def _single_day(rows: DataFrame) -> dt.date:
    days = rows.select("day").distinct().limit(2).collect()
    if len(days) != 1:
        raise ValueError("rows must belong to exactly one day")
    return days[0][0]


def bulk_insert(spark: SparkSession, base_dir: str, rows: DataFrame) -> DataFrame:
    """Append one new day of price rows to the history.

    The rows are checked before anything is written: a key repeated within
    ``rows`` or already stored on that day fails the job. The check is a
    grouped count plus a semi-join, and only its first offending key comes
    back to the driver. Rows are written as given; the input is staged once
    in the run folder so the check and the write read the same rows without
    computing them twice. Returns every row of the day afterwards.
    """
    t = Tables(spark, base_dir, "bulk_insert")
    rows = t.workspace.write(rows.select(PRICE_COLUMNS), "staged")
    day = _single_day(rows)
    history = PriceHistory(t.workspace, t.product_prices)
    existing = history.read_day(day)
    clash = hist.duplicate_keys(rows, existing, ["day", *KEY]).limit(1).collect()
    if clash:
        raise DuplicateKeyError(f"key already present or repeated: {tuple(clash[0])}")
    history.write_day(day, existing.unionByName(rows))
    return history.read_day(day)


def merge_day_prices(spark: SparkSession, base_dir: str, rows: DataFrame) -> DataFrame:
    """Upsert recomputed ranges into their day, newest updated_at winning.

    A new key is inserted; a stored key takes new bounds and updated_at only
    when the new updated_at is strictly later. Only that day is rewritten.
    Stored copies of a key are read once.
    """
    t = Tables(spark, base_dir, "merge_product_prices")
    day = _single_day(rows)
    history = PriceHistory(t.workspace, t.product_prices)
    stored = history.read_day(day).dropDuplicates(["day", *KEY])
    history.write_day(day, merge.merge_product_prices(stored, rows.select(PRICE_COLUMNS)))
    return history.read_day(day)


def delete_day_prices(spark: SparkSession, base_dir: str, keys: DataFrame,
                      day: dt.date | None = None) -> DataFrame:
    """Delete (product_id, price_type) keys from one day (default: the last).

    Returns the keys that existed on the day and were removed; other days
    and other keys are untouched.
    """
    t = Tables(spark, base_dir, "delete_product_prices")
    day = day or t.last_day
    history = PriceHistory(t.workspace, t.product_prices)
    kept, removed = merge.delete_product_prices(history.read_day(day), keys)
    removed = t.workspace.write(removed.distinct(), "removed_keys")
    history.write_day(day, kept)
    return removed


def load_base_prices(spark: SparkSession, base_dir: str, rows: DataFrame,
                     as_of: dt.datetime) -> DataFrame:
    """Upsert baseline prices (product_id, price_type, price) without a version gate.

    A stored key takes the new price and ``updated_at = as_of`` and keeps its
    created_at; a new key is created at ``as_of``. Writes and returns the
    whole base price table, one row per key. Two prices for one key in
    ``rows`` fail the job; equal rows count once.
    """
    t = Tables(spark, base_dir, "base_price_load")
    rows = rows.select(*KEY, "price").distinct()
    clash = rows.groupBy(*KEY).count().where("count > 1").limit(1).collect()
    if clash:
        raise DuplicateKeyError(f"key has several prices: {tuple(clash[0])[:-1]}")
    table = merge.merge_base_prices(t.base_prices.dropDuplicates(KEY), rows, as_of)
    return t.workspace.write(table.select([f.name for f in BASE_PRICES.fields]), "base_prices")
