"""How many offers ask each price, kept current from changed offers alone.

When the cheapest or dearest offer of a product goes, the next price is found in
the counts, however many offers the product has. A change of an offer takes one
from the counts of its old price types and adds one to those of its new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebands.operators.offers import price_type_membership
from pricebands.operators.replay import BEFORE_ALL, OPEN
from pricebands.streaming.follower import Follower, Trigger
from pricebands.streaming.ranges import price_type_versions

KEY = ["product_id", "price_type"]
LEVEL = [*KEY, "currency_code", "price"]


def price_counts(offers: DataFrame, shops: DataFrame) -> DataFrame:
    """(product_id, price_type, currency_code, price, offers) of every price asked."""
    members = price_type_membership(offers, shops, keep=("product_id", "currency_code", "price"))
    return members.groupBy(*LEVEL).agg(F.count("*").alias("offers"))


def count_changes(offers: DataFrame, shops: DataFrame) -> DataFrame:
    """What each batch adds to or takes from the counts: (batch, *LEVEL, change).

    ``offers`` and ``shops`` are versions. Only those that begin or end with a
    batch are shuffled.
    """
    ends = F.array(F.struct(F.col("since").alias("batch"), F.lit(1).alias("change")),
                   F.struct(F.col("until").alias("batch"), F.lit(-1).alias("change")))
    return (price_type_versions(offers, shops, "product_id", "currency_code", "price")
            .where((F.col("since") > BEFORE_ALL) | (F.col("until") < OPEN))
            .withColumn("price_type", F.explode("price_types")).select(*LEVEL, F.inline(ends))
            .where((F.col("batch") > BEFORE_ALL) & (F.col("batch") < OPEN))
            .groupBy("batch", *LEVEL).agg(F.sum("change").alias("change")).where("change != 0"))


def counts_after(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """The counts after all changes; prices that nobody asks any more are gone."""
    return (counts.unionByName(changes.select(*LEVEL, F.col("change").alias("offers")))
            .groupBy(*LEVEL).agg(F.sum("offers").alias("offers")).where("offers != 0"))


def moved_ranges(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """(batch, *KEY, min_price, max_price) of each range that a batch moved.

    The bounds are null where no offer is left. ``counts`` is the state before
    the first batch. Of the prices whose count stays, only the lowest and the
    highest of a key are compared with those that change.
    """
    price = [*KEY, "price"]
    changed = changes.groupBy("batch", *price).agg(F.sum("change").alias("change"))
    before = (counts.join(changes.select(*KEY).distinct(), KEY, "left_semi")
              .groupBy(*price).agg(F.sum("offers").alias("change")))
    some = changed.select(*price).distinct()
    steady = before.join(some, price, "left_anti").groupBy(*KEY).agg(
        F.min("price").alias("low"), F.max("price").alias("high"))
    at_price = Window.partitionBy(*price).orderBy("batch")
    asked = (before.join(some, price, "left_semi").withColumn("batch", F.lit(BEFORE_ALL).cast("bigint"))
             .unionByName(changed)
             .select(*price, F.col("batch").alias("since"), F.sum("change").over(at_price).alias("offers"),
                     F.lead("batch", 1, OPEN).over(at_price).alias("until"))
             .where("offers > 0").drop("offers"))
    batches = changes.select("batch", *KEY).distinct()
    batches = batches.unionByName(batches.select(
        F.lit(BEFORE_ALL).cast("bigint").alias("batch"), *KEY).distinct())
    in_force = (F.col("since") <= F.col("batch")) & (F.col("batch") < F.col("until"))
    bounds = (batches.join(asked, KEY, "left").groupBy("batch", *KEY)
              .agg(F.min(F.when(in_force, F.col("price"))).alias("min_price"),
                   F.max(F.when(in_force, F.col("price"))).alias("max_price"))
              .join(steady, KEY, "left")
              .select("batch", *KEY, F.least("min_price", "low").alias("min_price"),
                      F.greatest("max_price", "high").alias("max_price")))
    value = F.struct("min_price", "max_price")
    return (bounds.withColumn("_old", F.lag(value).over(Window.partitionBy(*KEY).orderBy("batch")))
            .where((F.col("batch") > BEFORE_ALL) & ~value.eqNullSafe(F.col("_old"))).drop("_old"))


class PriceCounts(Follower):
    """Keeps ``price_counts``, and lists the ranges that each hour moved."""

    name = "price_counts"

    def first(self, offers: DataFrame, shops: DataFrame) -> DataFrame:
        return price_counts(offers, shops)

    def advance(self, table: DataFrame, trigger: Trigger) -> DataFrame:
        changes = trigger.ws.write(count_changes(trigger.offers, trigger.shops),
                                   f"count_changes/n={trigger.n}")
        trigger.ws.write(moved_ranges(table, changes).join(trigger.hours.select("batch", "as_of"), "batch"),
                         f"moved_ranges/n={trigger.n}")
        return counts_after(table, changes)
