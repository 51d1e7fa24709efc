"""Structured Streaming versions of the ingest, quarantine, counts and catalog.

Input is a stream of export lines: Parquet files shaped like the line table
(picked up oldest first, so files in arrival order) or CSV export files
appearing in a folder. Every query keeps its progress in a checkpoint folder;
after a stop, starting it again with the same checkpoint resumes where it
left off.

- Typed records and the mass quarantine go through Spark's Parquet file sink,
  whose commit log makes every batch appear exactly once.
- Running counts are streaming aggregations: the counts live in the
  checkpointed state store and each batch rewrites the small result table.
- The current catalog holds no streaming state: each batch is reduced to one
  version per id and merged into the stored catalog, of which only the buckets
  of the batch's ids are written anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strewnfield.plans import catalog as cat
from strewnfield.plans import questions as q
from strewnfield.sinks.versions import VersionedTables, folder_exists
from strewnfield.sources import landing
from strewnfield.sources.text_files import open_text


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def parquet_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of line-table rows from the Parquet table at ``path``.

    ``path`` is a folder of Parquet files or a single file; a single file is
    streamed from its folder with a file-name filter.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.load(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).load(folder)


def _writer(df: DataFrame, checkpoint: str, available_now: bool):
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if available_now else writer


def start_ingest(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append typed records of every arriving line to the Parquet table ``out_path``."""
    records = landing.ingest_landings(lines)
    return _writer(records, checkpoint, available_now).format("parquet").outputMode("append").start(out_path)


def ingest_export_folder(spark: SparkSession, folder: str, out_path: str, checkpoint: str) -> DataFrame:
    """Take in the CSV files that were added to ``folder`` since the last run.

    Appends typed records with ``file_id`` and ``byte_offset`` to the table
    ``out_path`` and returns it whole. ``checkpoint`` remembers the files. Large
    files are read by many tasks. A run that was stopped is taken up again: its
    batch has a folder of its own, which is written anew.
    """
    columns = ["file_id", "byte_offset", *(c for c in landing.LANDING_COLUMNS if c not in ("line_id", "file_id"))]

    def append(batch: DataFrame, batch_id: int) -> None:
        records = landing.landing_records(landing.lines_of_files(batch))
        records.select(columns).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    lines = landing.placed_lines(open_text(spark.readStream, folder))
    _writer(lines, checkpoint, True).foreachBatch(append).start().awaitTermination()
    kinds = {field.name: field.dataType.simpleString() for field in landing.LANDINGS_SCHEMA} | {"byte_offset": "bigint"}
    schema = ", ".join(f"{name} {kinds[name]}" for name in columns)
    if not folder_exists(spark, out_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch bigint").parquet(out_path).select(columns)


def start_rejected_masses(
    lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Append records with unusable masses to the quarantine table ``out_path``."""
    rejected = q.rejected_masses(landing.landing_records(lines))
    return _writer(rejected, checkpoint, available_now).format("parquet").outputMode("append").start(out_path)


def _replace_table(out_path: str):
    store = VersionedTables(out_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.replace(batch.sparkSession, {"counts": batch})

    return write


def read_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest complete result of ``start_running_counts``."""
    return VersionedTables(out_path).read(spark, "counts")


def start_running_counts(
    lines: DataFrame, which: str, out_path: str, checkpoint: str, available_now: bool = False,
    threshold_g: float = q.DEFAULT_THRESHOLD_G,
) -> StreamingQuery:
    """Keep ``count_by_year``, ``count_by_class`` or ``count_valid_heavy`` current.

    The aggregation state is checkpointed; each batch replaces the result
    table with the complete, updated counts (one row per key).
    """
    records = landing.ingest_landings(lines)
    builders = {
        "count_by_year": q.count_by_year,
        "count_by_class": q.count_by_class,
        "count_valid_heavy": lambda r: q.count_valid_heavy(r, threshold_g),
    }
    counts = builders[which](records)
    return (
        _writer(counts, checkpoint, available_now)
        .outputMode("complete")
        .foreachBatch(_replace_table(out_path))
        .start()
    )


def start_latest_landings(
    lines: DataFrame,
    files: Callable[[SparkSession], DataFrame],
    catalog_path: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Upsert arriving versions into the catalog at ``catalog_path``, newest per id.

    ``files`` reads the table of delivered files; it is called for every batch.
    Lines of a file that is not in it yet wait beside the catalog and are taken
    up by the first batch after it is. A batch that runs again changes nothing.
    """
    store = cat.catalog_store(catalog_path)
    columns = ["line_id", "file_id", "byte_offset", "line"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delivered = files(spark).select("file_id", "exported_at")
        waiting = store.table(spark, "waiting")
        arrived = batch.select(columns) if waiting is None else batch.select(columns).union(waiting.select(columns)).distinct()
        versions = cat.versions(landing.landing_records(arrived), delivered)
        newest = cat.newest_per_id(versions).checkpoint()
        store.update(newest, cat.newest_per_id, {"waiting": arrived.join(delivered, "file_id", "left_anti").select(columns)})

    return _writer(lines, checkpoint, available_now).foreachBatch(merge).start()


def read_catalog(spark: SparkSession, catalog_path: str) -> DataFrame:
    """The streamed catalog with the columns of ``latest_landings``."""
    return cat.catalog_store(catalog_path).read(spark).select(*cat.CATALOG_COLUMNS)
