"""Tables written between the steps of one operator.

They lie under the session's shared work folder, so a lost executor costs only
the tasks that ran on it. A result may read them until the session ends, so
Spark's JVM removes the folder when it exits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebands.session import new_run_dir


class Scratch:
    """A fresh folder of intermediate Parquet tables."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_dir(spark, job)
        self.written = 0
        path, files = self._hadoop(self.folder)
        files.mkdirs(path)
        files.deleteOnExit(path)

    def _hadoop(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
        return path, path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def keep(self, df: DataFrame) -> DataFrame:
        """Write df and read it back, which cuts its lineage."""
        self.written += 1
        folder = f"{self.folder}/{self.written}"
        df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def drop(self, kept: DataFrame) -> None:
        """Remove a table that keep() wrote and nothing reads any more."""
        for folder in {file.rpartition("/")[0] for file in kept.inputFiles()}:
            if self.folder.rpartition("/")[2] in folder:
                path, files = self._hadoop(folder)
                files.delete(path, True)
