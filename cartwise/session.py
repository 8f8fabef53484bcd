"""Session settings the jobs rely on, and the shared work folder.

Jobs never create a session themselves; callers pass one in. ``build_session``
is a convenience for scripts and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock (dates of arrival times are UTC
# days), adaptive execution for skewed joins and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, app_name: str = "cartwise",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    The master and the number of shuffle partitions are the cluster's own
    unless given. ``checkpoint_dir`` names the shared folder for checkpoints
    and stored state; it only applies to a new session, since a running one
    cannot change it, and a folder already named by the cluster's defaults wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    if checkpoint_dir and "spark.checkpoint.dir" not in _cluster_defaults():
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _cluster_defaults() -> dict:
    from pyspark import SparkConf
    return dict(SparkConf().getAll())


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for stored tables, stream checkpoints and lineage cuts.

    It lives under the shared folder the cluster names in
    ``spark.checkpoint.dir``. When that is unset (a local run), a folder
    under ``spark.sql.warehouse.dir`` is used instead; on a cluster that must
    not be a folder of one machine. The setting itself is only read, never
    changed.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_cartwise_work"
        if root.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/_rdd_checkpoints")
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder (reliable, not local)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


ROWS_A_TASK = 500_000


def in_even_parts(df, rows: int, *keys: str):
    """``df`` of about ``rows`` rows, dealt out by ``keys`` so that no task sums up many more than ``ROWS_A_TASK``.

    Adaptive execution joins partitions by their compressed bytes. Purchase lines
    take a few bytes each, so a task would get millions of them, and sums that keep
    an entry for each line would fill its memory. Few rows stay where they are.
    """
    parts = -(-rows // ROWS_A_TASK)
    return df if parts <= df.sparkSession.sparkContext.defaultParallelism else df.repartition(parts, *keys)


def shuffled(df):
    """``df`` for a join in which both sides are dealt out by the key.

    For tables that grow with the data: copying one to every executor takes
    several times its stored size on the driver.
    """
    return df.hint("merge")
