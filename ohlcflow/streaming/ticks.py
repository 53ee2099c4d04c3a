"""Streaming jobs over the tick feed: clean tick ingestion and the live ticker.

Both run as Structured Streaming queries with a checkpoint under the
session's shared checkpoint folder.  Their sinks are written per
micro-batch with ``foreachBatch`` as idempotent partition overwrites keyed
by the batch id, so a batch replayed after a failure replaces its own
output instead of adding to it; together with the checkpointed offsets and
deduplication state this gives exactly-once results across restarts.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ohlcflow.operators.ticks import bad_tick_reason
from ohlcflow.schemas import TICKS_SCHEMA
from ohlcflow.sources import storage as S
from ohlcflow.sources.ticks import read_tick_stream
from ohlcflow.streaming.live_ticker import OUTPUT_SCHEMA, live_ticker_updates, present_state

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Counting the rows of the state would take another lookup for every tick.
STATE_SETTINGS = {STATE_STORE_CONF: DISK_STATE_STORE, "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"}

TICK_COLUMNS = ["symbol", "tick_id", "ts", "price", "size", "received_at"]


def overwrite_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str], spread_by: list[Column] | None = None) -> None:
    staged = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    S.overwrite_partitions(staged, path, partition_by + ["batch_id"], spread_by)


@contextmanager
def kept(batch: DataFrame) -> Iterator[DataFrame]:
    """A micro-batch that is read more than once; otherwise every read would go through the stream's state again."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def start_with_disk_state(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a query whose state lies on the executors' disks, as the tick_ids seen so far can outgrow their memory.

    A query keeps the settings that it started with, so the session's own are put back.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    conf = SparkSession.active().conf
    before = {name: conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def start_tick_ingest(spark: SparkSession, ticks_path: str, table: str, quarantine: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      file_name: str | None = None):
    """Start the ingestion stream: dedupe tick_ids, quarantine bad prints, append clean ticks."""
    stream = read_tick_stream(spark, ticks_path, max_files_per_trigger, file_name)
    unique = stream.dropDuplicates(["tick_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        with kept(batch):
            classified = batch.withColumn("reason", bad_tick_reason(F.col("price"), F.col("size")))
            classified = classified.withColumn("ts_date", F.to_date("ts"))
            good = classified.where(F.col("reason").isNull()).select(*TICK_COLUMNS, "ts_date")
            bad = classified.where(F.col("reason").isNotNull()).select(*TICK_COLUMNS, "reason", "ts_date")
            # A backlog may have few dates; its hours are written side by side.
            overwrite_batch(good, table, batch_id, ["ts_date"], [F.hour("ts")])
            overwrite_batch(bad, quarantine, batch_id, ["ts_date"], [F.hour("ts")])

    return start_with_disk_state(unique.writeStream.foreachBatch(write), checkpoint, available_now)


def start_live_ticker(spark: SparkSession, ticks_path: str, table: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      file_name: str | None = None):
    """Start the live ticker stream; each batch's updated symbol states are written to ``table``."""
    updates = live_ticker_updates(read_tick_stream(spark, ticks_path, max_files_per_trigger, file_name))

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(batch, table, batch_id, [])

    return start_with_disk_state(updates.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def latest_state(spark: SparkSession, table: str) -> DataFrame:
    """The newest written state row of every symbol."""
    rows = S.read_table(spark, table, T.StructType([*OUTPUT_SCHEMA.fields, T.StructField("batch_id", T.LongType())]))
    latest = rows.groupBy("symbol").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "symbol"]),
                                                 "batch_id").alias("s"))
    return present_state(latest.select("symbol", "s.*"))


def ingested_ticks(spark: SparkSession, table: str) -> DataFrame:
    return S.read_table(spark, table, TICKS_SCHEMA).select(*TICK_COLUMNS)


def run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tick feed into a clean tick table (and a quarantine) and return the table.

    Each call continues where the last one for the same folder ended.
    """
    folder, name = tick_source(spark, data_dir)
    out = S.table_path(spark, data_dir, "ticks_ingest")
    run(start_tick_ingest(spark, folder, f"{out}/ticks", f"{out}/quarantine", f"{out}/_checkpoint", file_name=name))
    return ingested_ticks(spark, f"{out}/ticks")


def live_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tick feed through the live ticker and return each symbol's final state.

    Each call continues where the last one for the same folder ended.
    """
    folder, name = tick_source(spark, data_dir)
    out = S.table_path(spark, data_dir, "live_ticker")
    run(start_live_ticker(spark, folder, f"{out}/state", f"{out}/_checkpoint", file_name=name))
    return latest_state(spark, f"{out}/state")


def tick_source(spark: SparkSession, data_dir: str) -> tuple[str, str | None]:
    """Folder to watch and file-name filter for the tick table of a data folder.

    A folder of tick files is streamed as it is; a single Parquet file is
    streamed through its parent folder with a file-name filter.
    """
    path = f"{data_dir.rstrip('/')}/ticks.parquet"
    if S.is_directory(spark, path):
        return path, None
    return data_dir.rstrip("/"), "ticks.parquet"
