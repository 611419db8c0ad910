"""Operators over the daily price history (day, product_id, price_type)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebands.schemas import PRICE_COLUMNS

KEY = ["product_id", "price_type"]


def day_prices_scan(history: DataFrame, day: dt.date, products: DataFrame) -> DataFrame:
    """Every stored row of ``day`` for the products in ``products``.

    The day filter reaches the scan (a partition filter on a day-partitioned
    table); the product set is a semi-join, so a product named many times
    still returns its rows once.
    """
    return (history.where(F.col("day") == F.lit(day))
            .join(products.select("product_id"), "product_id", "left_semi")
            .select(PRICE_COLUMNS))


def key_lookup(table: DataFrame, keys: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows of ``table`` whose key is in ``keys``, each row at most once."""
    return table.join(keys.select(*key_cols), key_cols, "left_semi")


def page_scan(table: DataFrame, order: list[str], skip: int = 0, limit: int = 100) -> DataFrame:
    """One offset/limit page in key order (a top-k per partition, no full sort)."""
    return table.orderBy(*order).offset(skip).limit(limit)


def carry_forward(day_rows: DataFrame, next_rows: DataFrame, next_day: dt.date) -> DataFrame:
    """Rows of the next day after copying ``day_rows`` into it.

    Rows the next day already has win; copied rows keep every value,
    updated_at included.
    """
    copied = (day_rows.join(next_rows.select(*KEY), KEY, "left_anti")
              .withColumn("day", F.lit(next_day)))
    return next_rows.select(PRICE_COLUMNS).unionByName(copied.select(PRICE_COLUMNS))


def prices_with_fallback(history: DataFrame, keys: DataFrame, today: dt.date) -> DataFrame:
    """Today's row of each key, else yesterday's, decided per key."""
    keys = keys.select(*KEY).distinct()
    today_rows = key_lookup(history.where(F.col("day") == F.lit(today)), keys, KEY)
    yesterday = today - dt.timedelta(days=1)
    older = (key_lookup(history.where(F.col("day") == F.lit(yesterday)), keys, KEY)
             .join(today_rows.select(*KEY), KEY, "left_anti"))
    return today_rows.unionByName(older)


def duplicate_keys(rows: DataFrame, existing: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keys repeated within ``rows`` or already present in ``existing``."""
    repeated = rows.groupBy(*key_cols).count().where(F.col("count") > 1).select(*key_cols)
    clashing = rows.select(*key_cols).join(existing.select(*key_cols), key_cols, "left_semi")
    return repeated.unionByName(clashing)


def sample_rows(rows: DataFrame, pct: float, limit: int | None, seed: int,
                key_cols: list[str]) -> DataFrame:
    """Keep each row with probability pct/100, then at most ``limit`` rows.

    The draw hashes the row key with the seed, so it does not depend on how
    the table is partitioned, and the same seed gives the same rows. The cap
    keeps the rows with the smallest hash: a top-k, not a global sort.
    """
    draw = (F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
            .bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(0x7FFFFFFFFFFFFFFF)))
    kept = rows.withColumn("_draw", draw).where(F.col("_draw") < F.lit(pct / 100.0))
    if limit is not None:
        kept = kept.orderBy("_draw").limit(limit)
    return kept.drop("_draw")


def reconcile(stored: DataFrame, ranges: DataFrame) -> DataFrame:
    """Stored rows with the recomputed bounds of their key and a mismatch flag."""
    recomputed = ranges.select(*KEY, F.col("min_price").alias("recomputed_min"),
                               F.col("max_price").alias("recomputed_max"))
    joined = stored.select(*KEY, "min_price", "max_price").join(recomputed, KEY, "left")
    mismatch = ~(F.col("min_price").eqNullSafe(F.col("recomputed_min"))
                 & F.col("max_price").eqNullSafe(F.col("recomputed_max")))
    return joined.withColumn("mismatch", mismatch)


def range_moves(history: DataFrame) -> DataFrame:
    """The days on which a stored range moved, with the size of each move.

    Each row is compared with the same key's row of the nearest earlier day
    that has one. A key has at most one row a day, so a window over the key
    holds no more rows than the history has days.
    """
    by_day = Window.partitionBy(*KEY).orderBy("day")
    moves = {c: (F.col(f"{c}_price") - F.lag(f"{c}_price").over(by_day)).cast("decimal(13,2)")
             for c in ("min", "max")}
    return (history.select("day", *KEY, *[m.alias(f"{c}_change") for c, m in moves.items()])
            .where((F.col("min_change") != 0) | (F.col("max_change") != 0)))
