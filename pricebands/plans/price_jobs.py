"""Batch jobs over the daily price history and the stored price events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.config import HISTORY_DAYS, SNAPSHOT_END, VALIDATION_LIMIT, VALIDATION_PCT
from pricebands.operators import history as hist
from pricebands.operators.ranges import (PRODUCT_PRICE_RANGES_SQL, price_documents,
                                         price_drops, product_price_ranges, products_without_all_offers)
from pricebands.plans.context import Tables, utc_midnight
from pricebands.schemas import PRICE_COLUMNS
from pricebands.sources.day_periods import PeriodHistory
from pricebands.sources.sinks import pack_documents, read_event_log, write_event_log
from pricebands.sources.tables import PriceHistory

KEY = ["product_id", "price_type"]


def _event_keys(events: DataFrame) -> DataFrame:
    return events.select("product_id", F.col("type").alias("price_type")).distinct()


def day_prices_scan_job(spark: SparkSession, base_dir: str, day: dt.date | None = None) -> DataFrame:
    """Every price type stored on one day for the products named by events."""
    t = Tables(spark, base_dir, "day_prices_scan")
    day = day or t.last_day
    return hist.day_prices_scan(t.product_prices, day, t.price_events.select("product_id"))


def key_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored price rows of every day matching the (product, type) keys of events."""
    t = Tables(spark, base_dir, "key_lookup")
    return hist.key_lookup(t.product_prices, _event_keys(t.price_events), KEY).select(PRICE_COLUMNS)


def page_scan_job(spark: SparkSession, base_dir: str, skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of the price history in (day, product_id, price_type) order."""
    t = Tables(spark, base_dir, "page_scan")
    return hist.page_scan(t.product_prices, ["day", *KEY], skip, limit).select(PRICE_COLUMNS)


def sample_day_prices_job(spark: SparkSession, base_dir: str, day: dt.date | None = None,
                          pct: float = VALIDATION_PCT, limit: int | None = VALIDATION_LIMIT,
                          seed: int = 42) -> DataFrame:
    """A capped random sample of one day's stored ranges."""
    t = Tables(spark, base_dir, "sample_day_prices")
    day = day or t.last_day
    rows = t.product_prices.where(F.col("day") == F.lit(day))
    return hist.sample_rows(rows, pct, limit, seed, KEY).select(
        "product_id", "price_type", "min_price", "max_price")


def prices_with_fallback_job(spark: SparkSession, base_dir: str,
                             today: dt.date | None = None) -> DataFrame:
    """Today's range of each event key, else yesterday's."""
    t = Tables(spark, base_dir, "prices_with_fallback")
    today = today or t.last_day
    rows = hist.prices_with_fallback(t.product_prices, _event_keys(t.price_events), today)
    return rows.select("product_id", "price_type", "day", "min_price", "max_price", "updated_at")


def carry_forward_day_job(spark: SparkSession, base_dir: str, day: dt.date | None = None) -> DataFrame:
    """Copy day D into D + 1, keeping rows D + 1 already has; write D + 1."""
    t = Tables(spark, base_dir, "carry_forward_day")
    day = day or t.last_day
    history = PriceHistory(t.workspace, t.product_prices)
    nxt = day + dt.timedelta(days=1)
    history.write_day(nxt, hist.carry_forward(history.read_day(day), history.read_day(nxt), nxt))
    return history.read_day(nxt)


def expire_days(history: PriceHistory, today: dt.date, keep: int) -> None:
    """Drop every day at or before today - keep."""
    cutoff = today - dt.timedelta(days=keep)
    for day in history.days():
        if day <= cutoff:
            history.drop_day(day)


def expire_history_job(spark: SparkSession, base_dir: str, today: dt.date | None = None,
                       keep: int = HISTORY_DAYS) -> DataFrame:
    """Drop days outside the retention window; report rows per remaining day."""
    t = Tables(spark, base_dir, "expire_history")
    today = today or t.last_day
    history = PriceHistory(t.workspace, t.product_prices)
    expire_days(history, today, keep)
    return history.read().groupBy("day").agg(F.count("*").alias("rows"))


def roll_over(history: PriceHistory, new_day: dt.date, keep: int = HISTORY_DAYS) -> None:
    """Expire old days, then carry every missed day forward up to ``new_day``."""
    expire_days(history, new_day, keep)
    earlier = [d for d in history.days() if d < new_day]
    if not earlier:
        return
    day = earlier[-1]
    while day < new_day:
        nxt = day + dt.timedelta(days=1)
        history.write_day(nxt, hist.carry_forward(history.read_day(day), history.read_day(nxt), nxt))
        day = nxt


def day_rollover_job(spark: SparkSession, base_dir: str, new_day: dt.date | None = None,
                     keep: int = HISTORY_DAYS) -> DataFrame:
    """Start a new UTC day: expire history and carry missed days forward."""
    t = Tables(spark, base_dir, "day_rollover")
    new_day = new_day or t.last_day + dt.timedelta(days=1)
    history = PriceHistory(t.workspace, t.product_prices)
    roll_over(history, new_day, keep)
    return history.read()


def history_periods_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price history rewritten as one row per range and run of days on which it held."""
    t = Tables(spark, base_dir, "history_periods")
    return PeriodHistory.of(t.workspace, t.product_prices).periods()


def rebuild_day(history: PriceHistory, ranges: DataFrame, day: dt.date,
                as_of: dt.datetime) -> None:
    """Replace one day with freshly computed ranges.

    Keys whose bounds did not move keep their stored updated_at; new or
    changed keys get ``as_of``; keys without offers disappear.
    """
    stored = history.read_day(day).select(
        *KEY, F.col("min_price").alias("s_min"), F.col("max_price").alias("s_max"),
        F.col("updated_at").alias("s_updated_at"))
    same = (F.col("s_min") == F.col("min_price")) & (F.col("s_max") == F.col("max_price"))
    rows = (ranges.join(stored, KEY, "left")
            .select(F.lit(day).alias("day"), "product_id", "country_code", "price_type",
                    "min_price", "max_price", "currency_code",
                    F.when(same, F.col("s_updated_at")).otherwise(F.lit(as_of)).alias("updated_at")))
    history.write_day(day, rows)


def rebuild_price_ranges_job(spark: SparkSession, base_dir: str, day: dt.date | None = None,
                             as_of: dt.datetime | None = None) -> DataFrame:
    """Recompute one day's ranges for every product and write that day."""
    t = Tables(spark, base_dir, "rebuild_price_ranges")
    day = day or t.last_day + dt.timedelta(days=1)
    as_of = as_of or utc_midnight(day)
    history = PriceHistory(t.workspace, t.product_prices)
    rebuild_day(history, product_price_ranges(t.current_offers(), t.shops), day, as_of)
    return history.read_day(day)


def reconcile_prices_job(spark: SparkSession, base_dir: str, day: dt.date | None = None) -> DataFrame:
    """Stored ranges of one day that differ from a recomputation."""
    t = Tables(spark, base_dir, "reconcile_prices")
    day = day or t.last_day
    stored = t.product_prices.where(F.col("day") == F.lit(day))
    ranges = product_price_ranges(t.current_offers(), t.shops)
    return (hist.reconcile(stored, ranges).where("mismatch")
            .select(*KEY, "min_price", "max_price", "recomputed_min", "recomputed_max"))


def validation_job(spark: SparkSession, base_dir: str, day: dt.date | None = None,
                   pct: float = VALIDATION_PCT, limit: int | None = VALIDATION_LIMIT,
                   seed: int = 7) -> DataFrame:
    """Sample one day's ranges and compare them with a recomputation.

    Only the sampled products' offers are recomputed.
    Reports rows checked and mismatched; repairs nothing.
    """
    t = Tables(spark, base_dir, "validation_job")
    day = day or t.last_day
    rows = t.product_prices.where(F.col("day") == F.lit(day))
    sample = t.workspace.write(hist.sample_rows(rows, pct, limit, seed, KEY)
                               .select(*KEY, "min_price", "max_price"), "sample")
    products = sample.select("product_id").distinct()
    offers = t.current_offers().join(products, "product_id", "left_semi")
    checked = hist.reconcile(sample, product_price_ranges(offers, t.shops))
    result = t.workspace.write(checked.select(*KEY, "min_price", "max_price", "recomputed_min",
                                              "recomputed_max", "mismatch"), "checked")
    t.workspace.write(result.agg(F.count("*").alias("checked"),
                                 F.count_if("mismatch").alias("mismatched")), "report")
    return result


def price_documents_job(spark: SparkSession, base_dir: str, day: dt.date | None = None,
                        as_of: dt.datetime = SNAPSHOT_END) -> DataFrame:
    """One price document per product with an ALL_OFFERS row on the day."""
    t = Tables(spark, base_dir, "price_documents")
    day = day or t.last_day
    rows = t.product_prices.where(F.col("day") == F.lit(day))
    return price_documents(rows, int(as_of.timestamp()))


def price_drops_job(spark: SparkSession, base_dir: str,
                    as_of: dt.datetime = SNAPSHOT_END) -> DataFrame:
    """Publish every product's current ranges with their drops below the base prices."""
    t = Tables(spark, base_dir, "price_drops")
    offers = t.workspace.write(t.current_offers(), "offers")
    docs = t.workspace.write(
        price_documents(price_drops(offers, t.shops, t.base_prices), int(as_of.timestamp()),
                        price_drop=F.col("price_drop")), "documents")
    t.workspace.write(pack_documents(docs), "outbox")
    return docs


def publish_price_documents_job(spark: SparkSession, base_dir: str,
                                day: dt.date | None = None) -> DataFrame:
    """Publish the documents of the products named in the price event log."""
    t = Tables(spark, base_dir, "publish_price_documents")
    day = day or t.last_day
    rows = t.workspace.write(hist.day_prices_scan(t.product_prices, day,
                                                  t.price_events.select("product_id")), "day_rows")
    version = F.unix_seconds(F.current_timestamp())
    docs = t.workspace.write(price_documents(rows, version), "documents")
    t.workspace.write(products_without_all_offers(rows), "skipped_products")
    t.workspace.write(pack_documents(docs), "outbox")
    return docs


def price_document_sink_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack one day's price documents into JSON array messages."""
    docs = price_documents_job(spark, base_dir)
    t = Tables(spark, base_dir, "price_document_sink")
    outbox = t.workspace.write(pack_documents(docs), "outbox")
    return outbox.select("payload", "documents")


def price_event_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the price events as a JSON log and read them back typed."""
    t = Tables(spark, base_dir, "price_event_log")
    path = t.workspace.path("price_event_log")
    write_event_log(t.price_events, path, mode="overwrite")
    return read_event_log(spark, path)


# DuckDB statements of the jobs above, over views named after the tables.
LAST_DAY_SQL = "(SELECT max(day) FROM product_prices)"

DAY_PRICES_SCAN_SQL = f"""
SELECT * FROM product_prices
WHERE day = {LAST_DAY_SQL} AND product_id IN (SELECT product_id FROM price_events)
"""

KEY_LOOKUP_SQL = """
SELECT * FROM product_prices p
WHERE EXISTS (SELECT 1 FROM price_events e
              WHERE e.product_id = p.product_id AND e.type = p.price_type)
"""

PAGE_SCAN_SQL = """
SELECT * FROM product_prices ORDER BY day, product_id, price_type LIMIT 100 OFFSET 0
"""

PRICES_WITH_FALLBACK_SQL = f"""
WITH k AS (SELECT DISTINCT product_id, type AS price_type FROM price_events),
t AS (SELECT p.* FROM product_prices p JOIN k USING (product_id, price_type)
      WHERE p.day = {LAST_DAY_SQL}),
y AS (SELECT p.* FROM product_prices p JOIN k USING (product_id, price_type)
      WHERE p.day = {LAST_DAY_SQL} - 1
        AND NOT EXISTS (SELECT 1 FROM t WHERE t.product_id = p.product_id
                                          AND t.price_type = p.price_type))
SELECT product_id, price_type, day, min_price, max_price, updated_at FROM t
UNION ALL
SELECT product_id, price_type, day, min_price, max_price, updated_at FROM y
"""

CARRY_FORWARD_DAY_SQL = f"""
WITH n AS (SELECT * FROM product_prices WHERE day = {LAST_DAY_SQL} + 1)
SELECT * FROM n
UNION ALL
SELECT CAST(p.day + 1 AS DATE), p.product_id, p.country_code, p.price_type, p.min_price,
       p.max_price, p.currency_code, p.updated_at
FROM product_prices p
WHERE p.day = {LAST_DAY_SQL}
  AND NOT EXISTS (SELECT 1 FROM n WHERE n.product_id = p.product_id
                                    AND n.price_type = p.price_type)
"""

EXPIRE_HISTORY_SQL = f"""
SELECT day, count(*) AS rows FROM product_prices
WHERE day > {LAST_DAY_SQL} - 35 GROUP BY day
"""

DAY_ROLLOVER_SQL = f"""
SELECT * FROM product_prices WHERE day > {LAST_DAY_SQL} + 1 - 35
UNION ALL
SELECT CAST(day + 1 AS DATE), product_id, country_code, price_type, min_price, max_price,
       currency_code, updated_at
FROM product_prices WHERE day = {LAST_DAY_SQL}
"""

RECONCILE_PRICES_SQL = f"""
WITH r AS ({PRODUCT_PRICE_RANGES_SQL})
SELECT p.product_id, p.price_type, p.min_price, p.max_price,
       r.min_price AS recomputed_min, r.max_price AS recomputed_max
FROM product_prices p LEFT JOIN r USING (product_id, price_type)
WHERE p.day = {LAST_DAY_SQL}
  AND (p.min_price IS DISTINCT FROM r.min_price OR p.max_price IS DISTINCT FROM r.max_price)
"""

REBUILD_PRICE_RANGES_SQL = f"""
WITH r AS ({PRODUCT_PRICE_RANGES_SQL})
SELECT CAST({LAST_DAY_SQL} + 1 AS DATE) AS day, product_id, country_code, price_type,
       min_price, max_price, currency_code,
       CAST(CAST({LAST_DAY_SQL} + 1 AS DATE) AS TIMESTAMPTZ) AS updated_at
FROM r
"""

PRICE_EVENT_LOG_SQL = "SELECT * FROM price_events"


# DuckDB statement of the range moves over a view product_prices.
RANGE_MOVES_SQL = """
SELECT * FROM (
    SELECT day, product_id, price_type,
           min_price - lag(min_price) OVER k AS min_change,
           max_price - lag(max_price) OVER k AS max_change
    FROM product_prices WINDOW k AS (PARTITION BY product_id, price_type ORDER BY day))
WHERE min_change <> 0 OR max_change <> 0
"""


def range_moves_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The moves of every stored price range over the kept history."""
    return hist.range_moves(Tables(spark, base_dir, "range_moves").product_prices)
