"""Session helpers: the settings the library relies on and reliable checkpoints."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library expects. Adaptive execution re-plans joins at
# run time, splits skewed join partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "staylens", **conf: str) -> SparkSession:
    """Create or reuse a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder of the session, setting it from the configuration.

    The cluster names a shared folder in ``spark.checkpoint.dir``. Only a local-mode
    session without any setting gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="staylens-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where a later step must see exactly the same rows again, for example
    after a sampled range partitioning whose boundaries must not shift.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, takes less disk, and gives later joins the
    real size of the table, so small ones are broadcast and skewed ones are split.
    """
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid4().hex}"
    df.write.parquet(folder)
    if _recording is not None:
        _recording.append(folder)
    return spark.read.schema(df.schema).parquet(folder)


_recording: list[str] | None = None


@contextmanager
def recorded_stages() -> Iterator[list[str]]:
    """Lists the folders that ``write_stage`` makes inside the block, for ``drop_stages``."""
    global _recording
    before, _recording = _recording, []
    try:
        yield _recording
    finally:
        _recording = before


def drop_stages(spark: SparkSession, folders: list[str]) -> None:
    """Delete recorded stage tables, once nothing reads them any more, and empty the list."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    while folders:
        path = hadoop.Path(folders.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
