"""Stored tables.

A `TableStore` is a folder of Parquet tables. Every write goes to a folder of its own. A
small numbered record, written last, then lists the folders that make up the table, so a
table is switched from one version to the next as a whole: readers keep the version they
began with, and a write that is stopped changes nothing. Replacing some partitions lists
new folders for these and the old ones for the rest. Two writers cannot both write the
same record; the later one applies its change to the other's version.

Old versions stay until the folder's owner removes them. Other small job state (such as
the load time a table was built up to) is a one-row JSON table written after the data.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from panelforge.session import warehouse_dir

_EMPTY = {"number": 0, "schema": None, "folders": [], "source": None}


class TableStore:
    """Parquet tables under one root folder (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_sources(cls, spark: SparkSession, source_folder: str) -> "TableStore":
        """A store in the session's warehouse, one namespace per source folder."""
        folder = source_folder.rstrip("/")
        tag = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:10]
        leaf = folder.rsplit("/", 1)[-1] or "root"
        return cls(spark, f"{warehouse_dir(spark)}/panelforge/{leaf}-{tag}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # Versions ------------------------------------------------------------------

    def _files(self, path: str):
        """Hadoop's view of `path`, and the file system that holds it."""
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return target, target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _record(self, name: str) -> dict:
        """The newest whole record of a table."""
        pattern, files = self._files(f"{self.path(name)}/_record-*")
        read = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString
        for status in sorted(files.globStatus(pattern) or [], key=lambda s: s.getPath().getName(), reverse=True):
            stream = files.open(status.getPath())
            try:
                return json.loads(read(stream, "UTF-8"))
            except json.JSONDecodeError:
                continue  # its writer was stopped
            finally:
                stream.close()
        return dict(_EMPTY)

    def _switch(self, name: str, change: Callable[[dict], dict]) -> None:
        """Make `change` of the newest record the next one."""
        pattern, files = self._files(f"{self.path(name)}/_record-*")
        while True:
            now = self._record(name)
            used = [int(s.getPath().getName().split("-")[1]) for s in files.globStatus(pattern) or []]
            number = max(used, default=0) + 1
            target, _ = self._files(f"{self.path(name)}/_record-{number:012d}")
            try:
                stream = files.create(target, False)
            except Py4JJavaError:
                if files.exists(target):
                    continue  # another writer was faster
                raise
            stream.write(bytearray(json.dumps(change(now) | {"number": number}).encode()))
            stream.close()
            if self._record(name)["number"] >= number:
                return

    def _write_version(self, df: DataFrame, name: str, partition_by: Sequence[str]) -> list[str]:
        """Write `df` to a new folder; returns its partition folders, or itself without any."""
        version = f"_version={uuid.uuid4().hex}"
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(f"{self.path(name)}/{version}")
        if not partition_by:
            return [version]
        pattern, files = self._files(f"{self.path(name)}/{version}/" + "/".join(f"{c}=*" for c in partition_by))
        found = [s.getPath().toString() for s in files.globStatus(pattern) or []]
        return [version + path.split(version, 1)[1] for path in sorted(found)]

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = (), source: str | None = None) -> None:
        """Replace the table as a whole. `source` may name what it was made from."""
        folders = self._write_version(df, name, partition_by)
        self._switch(name, lambda _: {"schema": df.schema.json(), "folders": folders, "source": source})

    def replace(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = (), source: str | None = None
    ) -> DataFrame:
        """Replace the table as a whole and return it read back from storage."""
        self.write(df, name, partition_by, source)
        return self.read(name)

    def replace_partitions(
        self, df: DataFrame, name: str, partition_by: Sequence[str], values: Sequence[object] | None = None
    ) -> None:
        """Replace the partitions that occur in `df`; others stay as they are.

        With one partition column, `values` names the partitions to replace instead, so
        that those without a row in `df` become empty.
        """
        folders = self._write_version(df, name, partition_by)
        gone = {folder.split("/", 1)[1] for folder in folders}
        if values is not None:
            gone |= {f"{partition_by[0]}={value}" for value in values}

        def change(now: dict) -> dict:
            kept = [folder for folder in now["folders"] if folder.partition("/")[2] not in gone]
            return {"schema": now["schema"] or df.schema.json(), "folders": kept + folders, "source": None}

        self._switch(name, change)

    def read(self, name: str) -> DataFrame:
        """The newest version; it stays readable when the table is replaced."""
        record = self._record(name)
        if not record["schema"]:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        schema = StructType.fromJson(json.loads(record["schema"]))
        if not record["folders"]:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.path(name)}/{folder}" for folder in record["folders"]]
        rows = self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*paths)
        return rows.select(*[f"`{field.name}`" for field in schema])

    def exists(self, name: str) -> bool:
        return bool(self._record(name)["schema"])

    def version(self, name: str) -> int:
        """The number of the newest version, 0 for none."""
        return self._record(name)["number"]

    def source(self, name: str) -> str | None:
        """What the newest version was made from, as given when it was written."""
        return self._record(name)["source"]

    # Other records ---------------------------------------------------------------

    def publish(self, name: str, path: str) -> None:
        """Record that the files under `path` are complete and stand for `name`."""
        record = self.spark.createDataFrame([(path,)], "path string").coalesce(1)
        record.write.text(self.path(f"{name}/published-{uuid.uuid4().hex}"))

    def published(self, name: str) -> str | None:
        """The folder published for `name`; the same one for every reader if there are several."""
        try:
            found = self.spark.read.text(self.path(f"{name}/published-*")).agg(F.min("value")).first()
        except AnalysisException:
            return None
        return found[0]

    def write_state(self, name: str, values: dict) -> None:
        """Record job state as a one-row table, replacing the previous record."""
        self.spark.createDataFrame([values]).coalesce(1).write.mode("overwrite").json(
            self.path(f"_state/{name}")
        )

    def read_state(self, name: str) -> dict | None:
        try:
            rows = self.spark.read.json(self.path(f"_state/{name}")).collect()
        except AnalysisException:
            return None
        return rows[0].asDict() if rows else None


def files_version(spark: SparkSession, folder: str, tables: Sequence[str]) -> str:
    """A digest of the names, sizes and times of all files of source tables. It changes
    when a table does, and takes a look at the folders only."""
    digest = hashlib.sha1()
    for name in tables:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        files = []
        while found.hasNext():
            status = found.next()
            files.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
        digest.update("\n".join([name, *sorted(files)]).encode())
    return digest.hexdigest()
