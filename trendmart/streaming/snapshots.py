"""Structured Streaming jobs over landed snapshot rows and feed files.

Every job reads new files from a landing folder, keeps its progress in a
checkpoint folder, and can be stopped and restarted at any point: the file
source records which files each micro-batch read, and every table records what a
micro-batch changes in it, so that a replayed batch doesn't count twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trendmart.operators import cleanse
from trendmart.operators.joins import broadcast_if_small
from trendmart.plans.refresh import fold_in_rows
from trendmart.schemas import COUNTERS, RAW_SNAPSHOT
from trendmart.session import Markers, Steps, materialize
from trendmart.sources import feed_files

EPOCH = "_batch"


def snapshot_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw snapshot rows from Parquet files landing under ``landing``."""
    reader = spark.readStream.schema(RAW_SNAPSHOT).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with an available-now trigger has processed
    every file present at its start; re-raise its failure if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class BatchTable:
    """A Parquet table written one micro-batch at a time.

    Each batch's rows go to the partition ``_batch=<id>``, replaced if the
    batch is replayed after a failure, so the table holds every batch exactly
    once whatever the restarts.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = T.StructType(schema.fields + [T.StructField(EPOCH, T.LongType())])

    def write(self, rows: DataFrame, batch_id: int) -> None:
        (
            rows.withColumn(EPOCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(EPOCH)
            .parquet(self.path)
        )

    def read(self, before: int | None = None) -> DataFrame:
        if not Markers(self.spark, self.path).exists(""):  # nothing was written yet
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return df if before is None else df.where(F.col(EPOCH) < before)


class StateTable:
    """A Parquet table of which every micro-batch rewrites some partitions.

    A batch's rows are merged with those of the partitions that it touches. Steps are
    recorded per batch, so a replayed batch counts once, and one that was stopped
    while it replaced partitions finishes that.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition: str):
        self.spark, self.path, self.schema, self.partition = spark, path, schema, partition

    def _steps(self, batch_id: int) -> Steps:
        return Steps(self.spark, f"{self.path}-batches/{batch_id}")

    def read(self) -> DataFrame:
        if not Markers(self.spark, self.path).exists(""):  # nothing was written yet
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def record(self, batch_id: int, step: str, rows: Callable[[], DataFrame]) -> DataFrame:
        return self._steps(batch_id).record(step, rows)

    def update(self, batch_id: int, new: DataFrame, merge: Callable[[DataFrame], DataFrame], also: Sequence = ()) -> None:
        """Replace the partitions of ``new`` rows, and those listed in ``also``, by
        what ``merge`` makes of their old rows and the new ones."""
        new = self.record(batch_id, "new", lambda: new)

        def merged() -> DataFrame:
            touched = [p for (p,) in new.select(self.partition).distinct().collect()]  # partitions are few
            known = self.read().where(F.col(self.partition).isin([*touched, *also]))
            return merge(known.unionByName(new)).select(*self.schema.names)

        def write(rows: DataFrame) -> None:
            rows = rows.hint("rebalance", self.partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            rows.partitionBy(self.partition).parquet(self.path)

        self._steps(batch_id).replace("merged", merged, write)


def _start(writer, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start with the checkpoint; by default process what has landed and stop
    (``{"availableNow": True}``), or pass e.g. ``{"processingTime": "1 minute"}``."""
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


# Cleanse and append ----------------------------------------------------------


def _append_to_table(
    rows: DataFrame, cleansed: Callable[[DataFrame], DataFrame], table: str, checkpoint: str, trigger: dict | None
) -> StreamingQuery:
    """Cleanse each micro-batch and add it to the snapshot table that the batch jobs load too. Only
    the partitions that a batch touches are rewritten, and a replayed batch adds
    nothing twice."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fold_in_rows(batch.sparkSession, table, cleansed(batch), f"{checkpoint}-folds", f"batch-{batch_id}")

    return _start(rows.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def start_cleanse_stream(
    spark: SparkSession, landing: str, documents: DataFrame, table: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Cleanse arriving rows (category documents as a static lookup) and append
    them to the partitioned snapshot table, an existing table of the catalog."""
    rows = snapshot_stream(spark, landing, max_files_per_trigger)
    return _append_to_table(rows, lambda batch: cleanse.cleanse(batch, documents), table, checkpoint, trigger)


# Drop repeated deliveries ----------------------------------------------------

COPY_COLUMNS = tuple(f.name for f in RAW_SNAPSHOT.fields if f.name not in ("source_file", "ingested_at"))


def copy_key(cols=COPY_COLUMNS) -> F.Column:
    """SHA-256 of every column but the delivery columns (NULLs kept as JSON
    null), so copies share a key and different rows practically never do."""
    return F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256)


def start_dedup_stream(
    spark: SparkSession, landing: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the first delivery of every set of copies.

    Within a micro-batch the earliest (ingested_at, source_file) of each copy
    key is chosen; across batches, keys already written by earlier batches are
    skipped. With rows arriving in ingestion order this keeps the first
    delivery exactly. The output table is also the state: the keys written,
    scanned one column at a time and filtered by the batch's own keys.
    """
    table = BatchTable(spark, out_path, T.StructType(RAW_SNAPSHOT.fields + [T.StructField("_key", T.StringType())]))
    cols = [f.name for f in RAW_SNAPSHOT.fields]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_key", copy_key())
        pending = f"{out_path}/_pending/batch={batch_id}"
        keys = materialize(rows.groupBy("_key").agg(F.count("*").alias("copies")), f"{pending}/keys", replace=True)
        # Keys with copies, in this batch or written before, are few. Only their rows
        # are grouped; all others go from the landed files to the table.
        repeated = broadcast_if_small(keys.where("copies > 1").select("_key"))
        first = F.min_by(F.struct(*cols), F.struct("ingested_at", "source_file")).alias("r")
        firsts = rows.join(repeated, "_key", "left_semi").groupBy("_key").agg(first).select("r.*", "_key")
        best = rows.join(repeated, "_key", "left_anti").select(*cols, "_key").unionByName(firsts)
        seen = table.read(before=batch_id).select("_key").join(broadcast_if_small(keys.select("_key")), "_key", "left_semi")
        seen = materialize(seen, f"{pending}/seen", replace=True)
        table.write(best.join(broadcast_if_small(seen), "_key", "left_anti"), batch_id)

    writer = snapshot_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(per_batch)
    return _start(writer, checkpoint, trigger)


def deduplicated_rows(spark: SparkSession, out_path: str) -> DataFrame:
    table = BatchTable(spark, out_path, T.StructType(RAW_SNAPSHOT.fields + [T.StructField("_key", T.StringType())]))
    return table.read().select(*[f.name for f in RAW_SNAPSHOT.fields])


# Keyed running statistics ----------------------------------------------------

STATS = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("dislikes", T.LongType()),
        T.StructField("comment_count", T.LongType()),
        T.StructField("first_day", T.DateType()),
        T.StructField("last_day", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("part", T.IntegerType()),
    ]
)


STATS_PARTITIONS = 64


def start_stats_stream(
    spark: SparkSession, landing: str, documents: DataFrame, table_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running peaks, trending span and row count per video and region.

    The table holds one row per key, in partitions by the key's hash. A micro-batch
    is aggregated first; then the partitions with its keys are rewritten, their rows
    merged with the batch's.
    """
    rows = cleanse.cleanse(snapshot_stream(spark, landing, max_files_per_trigger), documents)
    table = StateTable(spark, table_path, STATS, "part")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        part = F.pmod(F.xxhash64("video_id", "region"), F.lit(STATS_PARTITIONS)).cast("int").alias("part")
        days = batch.withColumns({"first_day": F.col("trending_date"), "last_day": F.col("trending_date"), "rows": F.lit(1)})
        table.update(batch_id, _merged_stats(days.select("*", part)), _merged_stats)

    return _start(rows.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def _merged_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("video_id", "region", "part").agg(
        *[F.max(c).alias(c) for c in COUNTERS],
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("rows").cast("long").alias("rows"),
    )


def current_stats(spark: SparkSession, table_path: str) -> DataFrame:
    """The keyed table: one row per video and region."""
    return StateTable(spark, table_path, STATS, "part").read().drop("part")


# Daily volume with a cutoff ----------------------------------------------------

DAY_CLOSE_DAYS = 4
VOLUME = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("video_id", T.StringType()),
        T.StructField("videos", T.LongType()),
        T.StructField("late_rows", T.LongType()),
        T.StructField("seen_until", T.TimestampType()),
        T.StructField("trending_date", T.DateType()),
    ]
)


def _close(day: str = "trending_date") -> Column:
    """When a trending day closes: 00:00 UTC four days after it."""
    return F.timestamp_seconds((F.unix_date(F.date_add(day, DAY_CLOSE_DAYS)) * 86400).cast("bigint"))


def start_daily_volume_stream(
    spark: SparkSession,
    landing: str,
    documents: DataFrame,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Distinct on-time videos and late rows per region and trending day.

    A row is on time when it was ingested before its trending day + 4 days,
    00:00 UTC (the day closes three days after it ends). An open day keeps the ids of
    its on-time videos. Once rows ingested after its close have arrived, the day is
    closed: its ids are dropped and only their number is kept. Should an on-time row
    of a closed day arrive after all, out of order, that day is counted anew from the
    landed files, so neither the order of files nor their batches change the result.
    """

    def counted(rows: DataFrame) -> DataFrame:
        on_time = F.col("ingested_at") < _close()
        return rows.groupBy("region", "trending_date", F.when(on_time, F.col("video_id")).alias("video_id")).agg(
            F.lit(0).cast("long").alias("videos"),
            F.count_if(~on_time).alias("late_rows"),
            F.max("ingested_at").alias("seen_until"),
        )

    rows = cleanse.cleanse(snapshot_stream(spark, landing, max_files_per_trigger), documents, keep=("ingested_at",))
    table = StateTable(spark, table_path, VOLUME, "trending_date")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        new = table.record(batch_id, "counted", lambda: counted(batch))
        before = table.read().agg(F.max("seen_until")).first()[0]
        until = max(filter(None, [before, new.agg(F.max("seen_until")).first()[0]]), default=None)
        ids = table.read().where("video_id IS NOT NULL")
        closing = [d for (d,) in ids.where(_close() <= F.lit(until)).select("trending_date").distinct().collect()]
        early = new.where(F.col("video_id").isNotNull() & (_close() <= F.lit(before))).select("trending_date").distinct()
        anew = [d for (d,) in early.collect()]  # days; there are few

        def merge(known: DataFrame) -> DataFrame:
            if anew:
                landed = spark.read.schema(RAW_SNAPSHOT).option("recursiveFileLookup", "true").parquet(landing)
                again = counted(cleanse.cleanse(landed, documents, keep=("ingested_at",)).where(F.col("trending_date").isin(anew)))
                stale = F.col("trending_date").isin(anew)
                known = known.withColumns({
                    "videos": F.when(stale, 0).otherwise(F.col("videos")),
                    "video_id": F.when(~stale, F.col("video_id")),
                }).unionByName(again.where("video_id IS NOT NULL"))
            closed = _close() <= F.lit(until)
            one = known.groupBy("region", "trending_date", "video_id").agg(
                F.sum("videos").alias("videos"), F.sum("late_rows").alias("late_rows"), F.max("seen_until").alias("seen_until")
            )
            return one.groupBy("region", "trending_date", F.when(~closed, F.col("video_id")).alias("video_id")).agg(
                (F.sum("videos") + F.count_if(closed & F.col("video_id").isNotNull())).alias("videos"),
                F.sum("late_rows").alias("late_rows"),
                F.max("seen_until").alias("seen_until"),
            )

        table.update(batch_id, new, merge, closing)

    return _start(rows.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def daily_volume(spark: SparkSession, table_path: str) -> DataFrame:
    """Per region and day: distinct on-time videos and late rows so far."""
    return (
        StateTable(spark, table_path, VOLUME, "trending_date")
        .read()
        .groupBy("region", "trending_date")
        .agg((F.sum("videos") + F.count("video_id")).alias("videos"), F.sum("late_rows").alias("late_rows"))
    )


# Landed feed files -----------------------------------------------------------


def landed_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The whole text of each ``.csv`` object, as it lands."""
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def start_feed_file_stream(
    spark: SparkSession, landing: str, documents: DataFrame, table: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Parse newly landed ``.csv`` objects by their own headers, cleanse the
    records and append them to the partitioned snapshot table, an existing table of
    the catalog; the file source reads every file exactly once across restarts."""
    files = feed_files.with_relative_paths(landed_file_stream(spark, landing, max_files_per_trigger), landing)
    return _append_to_table(
        files, lambda batch: cleanse.cleanse(feed_files.feed_records(batch), documents), table, checkpoint, trigger
    )
