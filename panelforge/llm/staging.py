"""Intermediate tables in the cluster's shared checkpoint folder.

A staged table cuts the plan's lineage: later steps read finished Parquet files
that survive lost executors, instead of repeating the work behind them.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from panelforge.session import ensure_checkpoint_dir


class StagedTable:
    """A DataFrame written once under the checkpoint folder and read back."""

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        self._path = f"{ensure_checkpoint_dir(spark)}/staged-{uuid4().hex}"
        df.write.parquet(self._path)
        self._spark = spark
        self.rows = spark.read.schema(df.schema).parquet(self._path)

    def drop(self) -> None:
        """Delete the files this object wrote, once nothing reads them any more."""
        jvm = self._spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._path)
        conf = self._spark.sparkContext._jsc.hadoopConfiguration()
        path.getFileSystem(conf).delete(path, True)


def staged(df: DataFrame) -> DataFrame:
    """`df` written to the checkpoint folder and read back."""
    return StagedTable(df).rows


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
