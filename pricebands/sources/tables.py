"""Reading the stored tables and writing new versions of them.

Tables are Parquet. A job never edits a table in place: it writes the new
version (or one day partition of it) under its own run folder and reads it
back, which cuts the lineage and makes a re-run after a lost executor or a
failed job safe. Reading and writing stay behind these few functions so a
catalog with ``MERGE INTO`` support can replace them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebands.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or manifest file through the cluster file system."""
    fs, jpath = _hadoop_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _hadoop_path(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


class Workspace:
    """A run folder that owns every table it writes.

    Only paths written through this object in this run may be removed by it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._owned: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: str | None = None,
              mode: str = "overwrite") -> DataFrame:
        """Write ``df`` as table ``name`` and return the table read back."""
        path = self.path(name)
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        self._owned.add(path)
        return self.read(name, df.schema)

    def read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def remove(self, path: str) -> None:
        """Delete a folder this workspace wrote earlier in this run."""
        if not any(path == p or path.startswith(p + "/") for p in self._owned):
            raise PermissionError(f"{path} was not written by this run")
        fs, jpath = _hadoop_path(self.spark, path)
        fs.delete(jpath, True)


_BASE_DAYS: dict[int, tuple[DataFrame, list[dt.date]]] = {}


def base_days(prices: DataFrame) -> list[dt.date]:
    """Distinct days of a stored history, read once per DataFrame object."""
    cached = _BASE_DAYS.get(id(prices))
    if cached is None or cached[0] is not prices:
        days = sorted(r[0] for r in prices.select("day").distinct().collect())
        _BASE_DAYS[id(prices)] = (prices, days)
        return days
    return cached[1]


class PriceHistory:
    """The daily price history: a stored base plus days written since.

    The stored history is read-only input. A job that changes a day writes
    the day's rows to a fresh folder and reads that folder in place of the
    stored day; a dropped day is hidden from reads. Because a write never
    replaces a folder another state may point to, a batch that is re-run
    after a failure starts again from exactly the state it started from.
    ``state()`` and ``from_state`` carry the day-to-folder map between
    batches of a stream.
    """

    def __init__(self, workspace: Workspace, base: DataFrame | None = None,
                 name: str = "product_prices", overrides: dict[dt.date, str] | None = None,
                 dropped: set[dt.date] | None = None):
        self.ws = workspace
        self.base = base
        self.name = name
        self.root = workspace.path(name)
        self.overrides: dict[dt.date, str] = dict(overrides or {})
        self.dropped: set[dt.date] = set(dropped or ())

    # ----- reading ---------------------------------------------------------------

    def _read_override(self, day: dt.date) -> DataFrame:
        from pricebands.schemas import PRICE_COLUMNS, PRODUCT_PRICES
        data = T.StructType([f for f in PRODUCT_PRICES.fields if f.name != "day"])
        return (self.ws.spark.read.schema(data).parquet(self.overrides[day])
                .withColumn("day", F.lit(day)).select(PRICE_COLUMNS))

    def read(self) -> DataFrame:
        from pricebands.schemas import PRICE_COLUMNS, PRODUCT_PRICES
        parts = []
        hidden = sorted(set(self.overrides) | self.dropped)
        if self.base is not None:
            base = self.base.select(PRICE_COLUMNS)
            if hidden:
                base = base.where(~F.col("day").isin(*[F.lit(d) for d in hidden]))
            parts.append(base)
        parts += [self._read_override(d) for d in sorted(self.overrides)]
        if not parts:
            return self.ws.spark.createDataFrame([], PRODUCT_PRICES)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def read_day(self, day: dt.date) -> DataFrame:
        if day in self.overrides:
            return self._read_override(day)
        if day in self.dropped or self.base is None:
            from pricebands.schemas import PRODUCT_PRICES
            return self.ws.spark.createDataFrame([], PRODUCT_PRICES)
        from pricebands.schemas import PRICE_COLUMNS
        return self.base.where(F.col("day") == F.lit(day)).select(PRICE_COLUMNS)

    def days(self) -> list[dt.date]:
        """The days present (a short list: one entry per stored day)."""
        found = set(self.overrides)
        if self.base is not None:
            found |= set(base_days(self.base))
        return sorted(found - self.dropped)

    # ----- writing ---------------------------------------------------------------

    def write_day(self, day: dt.date, rows: DataFrame) -> None:
        """Make ``rows`` (columns of the history) the rows of ``day``."""
        from pricebands.schemas import PRICE_COLUMNS
        data_cols = [c for c in PRICE_COLUMNS if c != "day"]
        path = f"{self.root}/{uuid.uuid4().hex}/day={day.isoformat()}"
        (rows.select(data_cols).sortWithinPartitions("product_id", "price_type")
         .write.mode("overwrite").parquet(path))
        self.ws._owned.add(path)
        self.overrides[day] = path
        self.dropped.discard(day)

    def write_days(self, rows: DataFrame, days: list[dt.date]) -> None:
        """Make ``rows`` the rows of all ``days``, in one write."""
        path = f"{self.root}/{uuid.uuid4().hex}"
        (rows.sortWithinPartitions("day", "product_id", "price_type")
         .write.mode("overwrite").partitionBy("day").parquet(path))
        self.ws._owned.add(path)
        for day in days:
            folder = f"{path}/day={day.isoformat()}"
            if path_exists(self.ws.spark, folder):
                self.overrides[day] = folder
                self.dropped.discard(day)
            else:  # a day without rows
                self.overrides.pop(day, None)
                self.dropped.add(day)

    def drop_day(self, day: dt.date) -> None:
        """Hide a day; its folder is removed when this run wrote it."""
        path = self.overrides.pop(day, None)
        if path is not None and any(path == p for p in self.ws._owned):
            self.ws.remove(path)
        self.dropped.add(day)

    def state(self) -> dict:
        return {"overrides": {d.isoformat(): p for d, p in self.overrides.items()},
                "dropped": sorted(d.isoformat() for d in self.dropped)}

    @classmethod
    def from_state(cls, workspace: Workspace, base: DataFrame | None, state: dict,
                   name: str = "product_prices") -> "PriceHistory":
        return cls(workspace, base, name,
                   {dt.date.fromisoformat(d): p for d, p in state.get("overrides", {}).items()},
                   {dt.date.fromisoformat(d) for d in state.get("dropped", [])})
