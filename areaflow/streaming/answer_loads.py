"""Loads that consume raw answers as they land, with Structured Streaming.

Both loads read the answer folder as a parquet file stream and process each
micro-batch with ``foreachBatch``. Progress is kept in the query's checkpoint, so a
restarted stream resumes after the last committed batch; a batch that is replayed
after a crash rewrites only its own output, so nothing is loaded twice. The stored
table is resolved when read, which makes the result independent of how the answers
were split into batches and of their order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaflow.operators.conform import conform_flow_items
from areaflow.operators.loads import absent_rows, read_folders
from areaflow.plans.answers import FLOW_KEY
from areaflow.plans.ingest import FLOW_SCHEMA, append_trade_answers, sales_table
from areaflow.sources.tables import path_exists
from areaflow.sources.xml_answers import flow_items

_RANK = ["fetched_at", "response_id", "item_no"]


def _run(stream: DataFrame, handler, checkpoint: str, max_files: int | None) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _answer_stream(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    """A file stream over ``source``: a folder that answers land in, or one parquet file."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not _is_folder(spark, source):
        # A single file is watched through a one-name glob of its folder; a plain file
        # path would be taken as the stream's base folder.
        folder, name = source.rstrip("/").rsplit("/", 1)
        source = f"{folder}/{{{name}}}"
    return reader.parquet(source)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def flow_candidates(spark: SparkSession, run_dir: str) -> DataFrame:
    """Rows the stream has logged: accepted items with their rank columns."""
    log = f"{run_dir}/log"
    if not path_exists(spark, log):
        return spark.createDataFrame([], FLOW_SCHEMA).select(
            *FLOW_SCHEMA.fieldNames(), F.lit(None).cast("timestamp").alias("fetched_at"),
            F.lit(None).cast("long").alias("response_id"), F.lit(None).cast("int").alias("item_no"))
    return spark.read.parquet(log).drop("batch_id")


def streamed_flow_table(spark: SparkSession, base_paths: list[str], run_dir: str) -> DataFrame:
    """The stored flow rows plus, per absent key, the best item the stream has logged."""
    base = read_folders(spark, FLOW_SCHEMA, base_paths)
    order = F.struct(*_RANK, "total_people", "male", "female")
    won = (flow_candidates(spark, run_dir).groupBy(*FLOW_KEY).agg(F.min(order).alias("_w"))
           .select(*FLOW_KEY, "_w.total_people", "_w.male", "_w.female"))
    return base.unionByName(absent_rows(won, base, FLOW_KEY))


def stream_flow_answers(spark: SparkSession, source: str, base_paths: list[str], run_dir: str,
                        max_files_per_batch: int | None = None) -> DataFrame:
    """Load flow answers landing under ``source`` into the flow table, insert-if-absent.

    Each micro-batch conforms its items, quarantines the rejected ones, keeps the best
    item per key within the batch and logs it unless the stored table has the key.
    Across batches the earliest-fetched item wins when the table is read, even if it
    arrived after another item with the same key.
    """
    base = read_folders(spark, FLOW_SCHEMA, base_paths)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keep = ["response_id", "fetched_at"]
        items = conform_flow_items(flow_items(batch, keep), keep + ["item_no"])
        (items.filter(F.col("reason").isNotNull()).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{run_dir}/quarantine/items/batch_id={batch_id}"))
        order = F.struct(*_RANK, "total_people", "male", "female")
        best = (items.filter(F.col("reason").isNull()).groupBy(*FLOW_KEY).agg(F.min(order).alias("_w"))
                .select(*FLOW_KEY, "_w.*"))
        (absent_rows(best, base, FLOW_KEY)
         .write.mode("overwrite").parquet(f"{run_dir}/log/batch_id={batch_id}"))

    _run(_answer_stream(spark, source, max_files_per_batch), handle, f"{run_dir}/checkpoint",
         max_files_per_batch)
    return streamed_flow_table(spark, base_paths, run_dir)


def stream_trade_answers(spark: SparkSession, source: str, base: DataFrame, run_dir: str,
                         max_files_per_batch: int | None = None) -> DataFrame:
    """Load sale answers landing under ``source``, replacing district-months of stored sales.

    Each micro-batch logs its complete answers and their accepted items (keyed by
    response_id, so a replayed batch adds nothing). Reading the table keeps, per
    district-month, only the answer with the latest fetch time.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_trade_answers(batch.sparkSession, batch, run_dir)

    _run(_answer_stream(spark, source, max_files_per_batch), handle, f"{run_dir}/checkpoint",
         max_files_per_batch)
    return sales_table(spark, base, run_dir)
