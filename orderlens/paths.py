"""Where jobs put the outputs they store.

Outputs and checkpoints go to the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session (tests, a laptop) without that
setting gets a fresh private folder, created once per session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}
_MADE_HERE: set[str] = set()
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """Root of the shared checkpoint folder, set on the SparkContext too."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor shares"
            )
        key = id(sc)
        if key not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="orderlens-")
        root = _LOCAL_FALLBACK[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one job's outputs."""
    path = f"{shared_dir(spark)}/orderlens/{name}-{uuid.uuid4().hex[:12]}"
    _MADE_HERE.add(path)
    return path


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder made by :func:`fresh_output_dir` in this process; other paths are left alone."""
    if path not in _MADE_HERE:
        return
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)
    _MADE_HERE.discard(path)


def materialize(df, name: str):
    """Write ``df`` as Parquet under the shared folder and return it read back.

    Cuts the lineage like a reliable checkpoint, so iterative jobs and lost
    executors never re-run the plan behind it, but stores columnar files that
    later reads prune and scan quickly. The shuffle files behind it are deleted
    once it is written, since nothing reads them again.
    """
    spark = df.sparkSession
    path = fresh_output_dir(spark, name)
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    stored = spark.read.parquet(path)
    stored._stored_in = path
    return stored


def discard(df) -> None:
    """Delete the files of a DataFrame returned by :func:`materialize`; nothing may read it any more."""
    if path := getattr(df, "_stored_in", None):
        remove_own(df.sparkSession, path)


def materialized_path(df) -> str | None:
    """The folder behind a DataFrame returned by :func:`materialize`, if any."""
    files = df.inputFiles()
    for made in _MADE_HERE:
        if files and all(f.replace("file://", "").replace("file:", "").startswith(made.replace("file:", "")) for f in files):
            return made
    return None
