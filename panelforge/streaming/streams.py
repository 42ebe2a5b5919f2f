"""Structured Streaming loaders.

Source lines land as Parquet files in a landing folder, in load-time order.

* `start_batting_load` appends loaded batting lines to a season-partitioned
  table through the file sink; its checkpoint records which files were
  processed and which output files were committed, so a restarted query
  neither loses nor repeats lines.
* `start_award_history` and `PanelMaintainer` revise stored rows from
  `foreachBatch`: each micro-batch first appends its lines (one partition
  per batch id, replaced as a whole so a retried batch cannot duplicate
  them), then recomputes only what the new lines can change: the award
  history of the names they touch, or the panel seasons they affect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from panelforge.plans.history import HISTORY_COLUMNS, award_history
from panelforge.plans.loading import advanced_lines, bad_salaries, batting_lines, pay_records
from panelforge.plans.panel import Sources, matched_seasons, season_floor_map, temporal_panel
from panelforge.sources.store import TableStore

# Award history rows are stored in name buckets so a revision rewrites only
# the buckets of the names a batch touches.
HISTORY_BUCKETS = 64


def _landing(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_batting_load(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    table_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append loaded batting lines (panel seasons, cleaned names) to a
    year-partitioned Parquet table; processes what has landed, then stops."""
    lines = batting_lines(_landing(spark, landing, schema, files_per_batch))
    return (
        lines.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("year")
        .trigger(availableNow=True)
        .start(table_path)
    )


def _bucket(c: str = "name_clean"):
    return F.pmod(F.xxhash64(F.col(c)), F.lit(HISTORY_BUCKETS)).cast("int")


def start_award_history(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    store: TableStore,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep `award_history_stream` equal to the award history of every line
    seen so far; a late line revises the counts of the lines after it."""

    def process(batch: DataFrame, epoch: int) -> None:
        lines = batting_lines(batch).withColumn("batch", F.lit(int(epoch)))
        store.replace_partitions(lines, "batting_stream_lines", ["batch"])
        touched = [r.b for r in lines.where(F.col("name_clean").isNotNull()).select(_bucket().alias("b")).distinct().collect()]
        if not touched:
            return
        stored = store.read("batting_stream_lines").drop("batch").where(_bucket().isin(touched))
        revised = award_history(stored).withColumn("bucket", _bucket())
        store.replace_partitions(revised, "award_history_stream", ["bucket"])

    stream = _landing(spark, landing, schema, files_per_batch)
    return stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stored_award_history(store: TableStore) -> DataFrame:
    return store.read("award_history_stream").select(*HISTORY_COLUMNS)


class PanelMaintainer:
    """Keeps `panel_stream` equal to the temporal panel of all lines seen.

    Each source stream stores its loaded lines per batch; after every batch
    the seasons it can affect are recomputed from all stored lines and their
    partitions replaced."""

    TABLES = {"batting": "panel_stream_batting", "advanced": "panel_stream_advanced", "pay": "panel_stream_pay"}

    def __init__(self, store: TableStore, floors: DataFrame):
        self.store = store
        self.floors = season_floor_map(floors)
        self.floor_frame = floors

    def _stored(self, kind: str) -> DataFrame | None:
        name = self.TABLES[kind]
        return self.store.read(name).drop("batch") if self.store.exists(name) else None

    def sources(self) -> Sources | None:
        frames = {k: self._stored(k) for k in self.TABLES}
        if any(v is None for v in frames.values()):
            return None
        return Sources(frames["batting"], frames["advanced"], frames["pay"], self.floor_frame)

    def _refresh(self, seasons: list[int]) -> None:
        """Recompute `seasons`, and once more if another stream stored lines meanwhile:
        the panel then written last always knows all lines."""
        while seasons:
            before = [self.store.version(name) for name in self.TABLES.values()]
            sources = self.sources()
            if sources is None:
                return
            panel = temporal_panel(matched_seasons(sources), self.floors).where(F.col("year").isin(seasons))
            self.store.replace_partitions(panel, "panel_stream", ["year"], seasons)
            if before == [self.store.version(name) for name in self.TABLES.values()]:
                return

    def _seasons_after(self, lines: DataFrame) -> list[int]:
        direct = lines.select("year")
        sources = self.sources()
        if sources is not None and "player" in lines.columns:
            first = lines.where(F.col("name_clean").isNotNull()).groupBy("name_clean").agg(F.min("year").alias("_from"))
            later = sources.batting.join(first, "name_clean").where(F.col("year") > F.col("_from")).select("year")
            direct = direct.unionByName(later)
        return sorted(int(r.year) for r in direct.where(F.col("year").isNotNull()).distinct().collect())

    def handler(self, kind: str):
        loader = {"batting": batting_lines, "advanced": advanced_lines, "pay": pay_records}[kind]

        def process(batch: DataFrame, epoch: int) -> None:
            lines = loader(batch)
            self.store.replace_partitions(lines.withColumn("batch", F.lit(int(epoch))), self.TABLES[kind], ["batch"])
            if kind == "pay":
                bad = bad_salaries(batch).withColumn("batch", F.lit(int(epoch)))
                self.store.replace_partitions(bad, "panel_stream_quarantine", ["batch"])
            self._refresh(self._seasons_after(lines))

        return process

    def start(self, spark: SparkSession, kind: str, landing: str, schema: StructType, checkpoint: str) -> StreamingQuery:
        stream = _landing(spark, landing, schema, None)
        return (
            stream.writeStream.foreachBatch(self.handler(kind))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def panel(self) -> DataFrame:
        return self.store.read("panel_stream")
