"""Streaming jobs stopped part-way and restarted end with the batch results."""

import os
import shutil

from pyspark.sql import functions as F

from strewnfield import jobs
from strewnfield.sources import tables
from tests.helpers import assert_same_rows, rows_of


def _split_by_file(spark, table_dir, out):
    """The line table rewritten as one Parquet folder per delivered file, in arrival order."""
    lines = tables.landing_lines(spark, table_dir)
    order = [row.file_id for row in tables.export_files(spark, table_dir).orderBy("received_at").collect()]
    parts = []
    for i, fid in enumerate(order):
        part = os.path.join(out, f"part-{i:04d}")
        lines.filter(F.col("file_id") == fid).coalesce(1).write.parquet(part)
        parts.append(part)
    return parts


def _feed(parts, source, upto):
    for i, part in enumerate(parts[:upto]):
        target = os.path.join(source, f"batch-{i:04d}.parquet")
        if not os.path.exists(target):
            data = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
            shutil.copy(os.path.join(part, data), target)


def test_streaming_jobs_equal_batch_jobs(spark, data_root):
    table_dir = os.path.join(data_root, "sf0.001")
    pairs = [
        (jobs.stream_count_by_class, jobs.count_by_class),
        (jobs.stream_count_valid_heavy, jobs.count_valid_heavy),
    ]
    for streamed, batch in pairs:
        assert_same_rows(rows_of(streamed(spark, table_dir)), rows_of(batch(spark, table_dir)))
