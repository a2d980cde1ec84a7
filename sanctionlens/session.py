"""A SparkSession configured the way the jobs expect at scale."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and partition counts from the sizes it
# measures at run time, splits skewed join partitions, and coalesces small
# shuffle partitions; input splits and shuffle partitions aim at ~256 MB.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
    # No web UI server; stage and task times come from explain() or the event log.
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "sanctionlens",
    master: str | None = None,
    checkpoint_dir: str | None = None,
    shuffle_partitions: int | None = None,
    **extra: str,
) -> SparkSession:
    """Get or create a session with the recommended settings.

    ``checkpoint_dir`` must name shared storage on a cluster; jobs keep their
    checkpoints, stream state and written tables there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_SETTINGS)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir is not None:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    settings.update(extra)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
