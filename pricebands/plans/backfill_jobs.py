"""Catching up after an outage: a backlog of feed messages applied day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.operators.replay import batch_times, table_after, versions
from pricebands.plans.context import Tables
from pricebands.plans.ingest import apply_batches, decode_batch
from pricebands.schemas import OFFERS, PRICE_COLUMNS, SHOPS
from pricebands.sources.feeds import read_feeds
from pricebands.sources.tables import PriceHistory
from pricebands.streaming.ranges import ranges_of_each_batch

DAY = 86_400
EPOCH = dt.date(1970, 1, 1)


def backfill_history(t: Tables, raw: DataFrame, history: PriceHistory, deny=None) -> list[dt.date]:
    """Apply ``raw`` in batches of one UTC day and fill the history; the days filled.

    All days are applied in one pass, and each product's ranges are computed
    only for days on which they may have moved. A day without messages repeats
    the day before it. Rows stored for a filled day are replaced. Writes the
    final shops and offers, the filled days and the quarantine.
    """
    day = F.floor(F.unix_seconds("received_at") / DAY).cast("bigint")
    messages = t.workspace.write(decode_batch(raw, deny).withColumn("batch", day), "messages")
    times = t.workspace.write(batch_times(messages, DAY), "times")
    first, last = times.agg(F.min("batch"), F.max("batch")).first()
    if first is None:
        return []
    shops, offers = apply_batches(t.workspace, messages, times, t.shops, t.current_offers())
    t.workspace.write(table_after(shops, SHOPS), "shops")
    t.workspace.write(table_after(offers, OFFERS), "offers")
    ranges = ranges_of_each_batch(versions(offers, OFFERS), versions(shops, SHOPS), first, last)
    closing = times.select("batch", F.col("as_of").alias("updated_at"))
    rows = (ranges.join(F.broadcast(closing), "batch", "left")  # one row per day
            .withColumn("updated_at", F.coalesce("updated_at", F.timestamp_seconds(F.col("batch") * DAY)))
            .withColumn("day", F.date_from_unix_date(F.col("batch").cast("int"))))
    days = [EPOCH + dt.timedelta(days=k) for k in range(first, last + 1)]
    history.write_days(rows.select(PRICE_COLUMNS), days)
    return days


def backfill_daily_ranges_job(spark: SparkSession, base_dir: str, deny=None) -> DataFrame:
    """The closing ranges of every day that the feeds cover."""
    t = Tables(spark, base_dir, "backfill_daily_ranges")
    history = PriceHistory(t.workspace, t.product_prices)
    days = backfill_history(t, read_feeds(spark, base_dir), history, deny)
    return history.read().where(F.col("day").isin(days)).select(
        "day", "product_id", "price_type", "country_code", "currency_code", "min_price", "max_price")
