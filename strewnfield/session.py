"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "strewnfield",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the settings the jobs are written for.

    AQE stays on so that shuffle partitions are coalesced and skewed
    partitions split at run time. ``checkpoint_dir`` is only applied when the
    cluster has not named one already.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Checkpoint files go once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not current_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def current_checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder of this session, if one is set."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        spark.sparkContext.setCheckpointDir(named)
        return spark.sparkContext.getCheckpointDir()
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder or fail with a clear message.

    Jobs that cut lineage write there; it must be a folder every executor can
    reach (HDFS, S3, ...), never a machine-local temporary path.
    """
    found = current_checkpoint_dir(spark)
    if not found:
        raise RuntimeError(
            "this job needs a shared checkpoint folder: set spark.checkpoint.dir "
            "or call SparkContext.setCheckpointDir before running it"
        )
    return found
