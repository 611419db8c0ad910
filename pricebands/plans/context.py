"""Shared inputs of the batch jobs: the stored tables under one folder."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.operators.offers import current_offers
from pricebands.session import apply_recommended, new_run_dir
from pricebands.sources.tables import Workspace, read_table


class Tables:
    """Lazy access to the stored tables of one data folder.

    Small scalar facts a job needs to pick its partitions (the last stored
    day, the end of the feeds) are read once with a one-row aggregate; no
    table is ever collected to the driver.
    """

    def __init__(self, spark: SparkSession, base_dir: str, job: str):
        apply_recommended(spark)
        self.spark = spark
        self.base_dir = base_dir
        self.job = job

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def workspace(self) -> Workspace:
        return Workspace(self.spark, new_run_dir(self.spark, self.job))

    def current_offers(self) -> DataFrame:
        return current_offers(read_table(self.spark, self.base_dir, "offers"))

    @cached_property
    def last_day(self) -> dt.date:
        """The greatest day of the stored price history (read from Parquet
        statistics where the reader can)."""
        prices = read_table(self.spark, self.base_dir, "product_prices")
        return prices.agg(F.max("day")).first()[0]

    @cached_property
    def feeds_end(self) -> dt.datetime:
        """The greatest received_at over the four feeds."""
        feeds = None
        for entity in ("shop", "offer", "availability", "buyable"):
            part = read_table(self.spark, self.base_dir, f"{entity}_feed").select("received_at")
            feeds = part if feeds is None else feeds.unionByName(part)
        return from_micros(feeds.agg(F.unix_micros(F.max("received_at"))).first()[0])


def utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def from_micros(micros: int) -> dt.datetime:
    """A UTC datetime from epoch microseconds (as collected from Spark)."""
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
