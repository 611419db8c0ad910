"""The four raw change feeds, read in batch or as streams.

A feed row is (seq, received_at, body): ``seq`` is the arrival order (a
broker offset), ``body`` the message text exactly as received. The four feeds
are read into one frame tagged with the entity they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.config import ENTITIES
from pricebands.schemas import FEED
from pricebands.sources.tables import table_path

FEED_COLUMNS = ["entity", "seq", "received_at", "body"]


def feed_name(entity: str) -> str:
    return f"{entity}_feed"


def tag_feed(feed: DataFrame, entity: str) -> DataFrame:
    return feed.select(F.lit(entity).alias("entity"), "seq", "received_at", "body")


def read_feeds(spark: SparkSession, base_dir: str, entities=ENTITIES,
               fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """All rows of the given feeds as (entity, seq, received_at, body)."""
    out = None
    for entity in entities:
        feed = (spark.read.format(fmt).schema(FEED).options(**(options or {}))
                .load(table_path(base_dir, feed_name(entity))))
        tagged = tag_feed(feed, entity)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def stream_feeds(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet",
                 max_files_per_trigger: int | None = None,
                 options: dict | None = None) -> DataFrame:
    """The feeds as one streaming frame (entity, seq, received_at, body).

    ``paths`` maps each entity to the folder its feed files land in. The
    schema is explicit; ``max_files_per_trigger`` bounds every micro-batch.
    """
    out = None
    for entity, path in paths.items():
        reader = spark.readStream.format(fmt).schema(FEED).options(**(options or {}))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        tagged = tag_feed(reader.load(path), entity)
        out = tagged if out is None else out.unionByName(tagged)
    return out
