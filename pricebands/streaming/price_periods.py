"""Price ranges as periods of validity.

A range is stored once, with the times from and to which it held, instead of
once a day. So the range at any moment can be read, and a day's true extremes.
"""

from __future__ import annotations

import datetime as dt
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebands.operators.ranges import product_price_ranges
from pricebands.operators.replay import BEFORE_ALL
from pricebands.streaming.follower import Follower, Trigger
from pricebands.streaming.ranges import RANGE, moved_products, range_steps

if TYPE_CHECKING:
    from pricebands.streaming.cdc import FeedStream

KEY = ["product_id", "price_type"]
PERIOD_COLUMNS = [*KEY, "valid_from", "valid_to", *RANGE]


def periods_after(current: DataFrame, steps: DataFrame) -> DataFrame:
    """Periods after the ``range_steps`` of some batches.

    ``current`` holds the periods that had no end before them. Each of these
    comes back, with its end if it has one now, beside the periods begun since.
    """
    begun = steps.where("changed").select(
        *KEY, "batch", F.col("as_of").alias("valid_from"), F.col("new").isNotNull().alias("_held"),
        *[F.col(f"new.{c}").alias(c) for c in RANGE])
    held = current.select(*KEY, F.lit(BEFORE_ALL).cast("bigint").alias("batch"), "valid_from",
                          F.lit(True).alias("_held"), *RANGE)
    in_order = Window.partitionBy(*KEY).orderBy("batch")
    return (held.unionByName(begun)
            .withColumn("valid_to", F.lead("valid_from").over(in_order))
            .where("_held").select(PERIOD_COLUMNS))


def ranges_at(periods: DataFrame, time: dt.datetime) -> DataFrame:
    """The ranges that held at ``time``; a period includes its start, not its end."""
    at = F.lit(time)
    return periods.where((F.col("valid_from").isNull() | (F.col("valid_from") <= at))
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


class PricePeriods(Follower):
    """Keeps the ranges in force. Periods that ended are appended to an output of their own."""

    name = "open_periods"
    ended = "ended_periods"

    def first(self, offers: DataFrame, shops: DataFrame) -> DataFrame:
        unknown = F.lit(None).cast("timestamp")
        return product_price_ranges(offers, shops).withColumns(
            {"valid_from": unknown, "valid_to": unknown}).select(PERIOD_COLUMNS)

    def advance(self, table: DataFrame, trigger: Trigger) -> DataFrame:
        named = moved_products(trigger.offers, trigger.shops).join(
            trigger.hours.select("batch", "as_of"), "batch")
        steps = range_steps(named, trigger.offers, trigger.shops, table)
        periods = trigger.ws.write(periods_after(table, steps), f"periods/n={trigger.n}")
        trigger.ws.write(periods.where("valid_to is not null"), f"{self.ended}/n={trigger.n}")
        return periods.where("valid_to is null")

    def all_periods(self, stream: FeedStream) -> DataFrame:
        """The periods of all hours that the stream has applied."""
        current = stream.followed(self)
        if not stream.ws.exists(self.ended):
            return current
        return stream.progress.outputs(self.ended).unionByName(current)
