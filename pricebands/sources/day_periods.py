"""The daily price history stored as periods of equal days.

Most ranges stay the same for days, so a full copy a day stores them again and
again. Here a row is stored once, with the first and last day on which it held,
and every day can still be read row for row. Periods lie in one folder per last
day. So reading a day skips the periods that ended before it, adding a day writes
only the periods that reached the day before, and expiring days drops folders.

Nulls are values like others. Rows that a day holds several times come back as often.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebands.schemas import PRICE_COLUMNS, PRODUCT_PRICES
from pricebands.sources.tables import Workspace, base_days, path_exists

KEY = ["product_id", "price_type"]
VALUES = [c for c in PRICE_COLUMNS if c != "day"]
STORED = T.StructType([f for f in PRODUCT_PRICES.fields if f.name != "day"]
                      + [T.StructField("first_day", T.DateType())])
ONE_DAY = dt.timedelta(days=1)

HISTORY_PERIODS_SQL = """
WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY ALL_COLUMNS, day) AS copy FROM product_prices
), runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY ALL_COLUMNS, copy ORDER BY day) AS INTEGER) AS run
    FROM copies
)
SELECT ALL_COLUMNS, min(day) AS first_day, max(day) AS last_day
FROM runs GROUP BY ALL_COLUMNS, copy, run
""".replace("ALL_COLUMNS", ", ".join(VALUES))


def history_periods(history: DataFrame) -> DataFrame:
    """Each run of neighbouring days with equal rows as one row with first_day and last_day.

    All steps group by the key and more, so the history is shuffled once. A key
    has no more rows than the history has days.
    """
    same = Window.partitionBy(*VALUES, "day").orderBy("day")
    in_order = Window.partitionBy(*VALUES, "_copy").orderBy("day")
    return (history.select(PRICE_COLUMNS).repartition(*KEY)
            .withColumn("_copy", F.row_number().over(same))
            .withColumn("_run", F.date_sub("day", F.row_number().over(in_order)))
            .groupBy(*VALUES, "_copy", "_run")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
            .drop("_copy", "_run"))


class PeriodHistory:
    """A price history in periods, written under a workspace.

    ``folders`` maps a last day to the folder of the periods that ended with it.
    A change writes new folders and leaves the old ones, so a job that is
    repeated after a failure starts from the history it started from.
    """

    def __init__(self, workspace: Workspace, folders: dict[dt.date, str] | None = None,
                 first_day: dt.date | None = None):
        self.ws = workspace
        self.folders = dict(folders or {})
        self.first_day = first_day

    @classmethod
    def of(cls, workspace: Workspace, history: DataFrame) -> PeriodHistory:
        """The same history as ``history``, which has one row per key and day."""
        periods = cls(workspace)
        periods._write(history_periods(history), base_days(history))
        return periods

    def _write(self, periods: DataFrame, last_days: list[dt.date]) -> None:
        """Replace the periods that end on ``last_days``."""
        name = f"price_periods/{uuid.uuid4().hex}"
        (periods.select(*STORED.names, "last_day").sortWithinPartitions("last_day", *KEY)
         .write.partitionBy("last_day").parquet(self.ws.path(name)))
        for day in last_days:
            self.folders.pop(day, None)
            folder = self.ws.path(f"{name}/last_day={day.isoformat()}")
            if path_exists(self.ws.spark, folder):
                self.folders[day] = folder

    def periods(self, since: dt.date = dt.date.min) -> DataFrame:
        """The periods that reach ``since`` or a later day, cut to the days kept."""
        found = self.ws.spark.createDataFrame([], STORED).withColumn("last_day", F.lit(None).cast("date"))
        for last_day, folder in sorted(self.folders.items()):
            if last_day >= since:
                found = found.unionByName(self.ws.spark.read.schema(STORED).parquet(folder)
                                          .withColumn("last_day", F.lit(last_day)))
        # greatest() leaves out a null, which stands for a history that nothing was dropped from.
        return found.withColumn("first_day", F.greatest("first_day", F.lit(self.first_day).cast("date")))

    def read_day(self, day: dt.date) -> DataFrame:
        """The rows of one day."""
        return (self.periods(since=day).where(F.col("first_day") <= F.lit(day))
                .withColumn("day", F.lit(day)).select(PRICE_COLUMNS))

    def read(self) -> DataFrame:
        """The rows of all days."""
        return (self.periods().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
                .select(PRICE_COLUMNS))

    def add_day(self, day: dt.date, rows: DataFrame) -> None:
        """Add a day after all others. Rows equal to one of the day before prolong its period."""
        latest = max(self.folders, default=dt.date.min)
        if day <= latest:
            raise ValueError(f"{day} is not after {latest}, the last day of the history")
        added = rows.select(*VALUES, F.lit(day).alias("first_day"), F.lit(True).alias("_holds"))
        if latest == day - ONE_DAY:
            before = self.ws.spark.read.schema(STORED).parquet(self.folders[latest])
            added = added.unionByName(before.withColumn("_holds", F.lit(False)))
        copies = Window.partitionBy(*VALUES, "_holds").orderBy("first_day")
        periods = (added.repartition(*KEY).withColumn("_copy", F.row_number().over(copies))
                   .groupBy(*VALUES, "_copy")
                   .agg(F.min("first_day").alias("first_day"), F.bool_or("_holds").alias("_holds"))
                   .withColumn("last_day", F.when(F.col("_holds"), F.lit(day)).otherwise(F.lit(latest))))
        self._write(periods, [latest, day] if latest == day - ONE_DAY else [day])

    def expire(self, cutoff: dt.date) -> None:
        """Forget ``cutoff`` and all days before it, without rewriting any period."""
        self.folders = {day: folder for day, folder in self.folders.items() if day > cutoff}
        self.first_day = max(self.first_day or cutoff, cutoff + ONE_DAY)
