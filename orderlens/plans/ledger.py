"""A ledger of applied batches, kept beside a stored table.

Each applied batch leaves one marker file ``<seq>__<batch_id>`` in the
table's ``_ledger`` folder, written only after the batch's data is fully
written (create under a temporary name, then rename). Data of step ``seq``
lives in a folder named after ``seq``, so re-running an interrupted step
overwrites its own partial output, and a step whose marker exists is skipped.
File operations go through the Hadoop FileSystem of the path, so the same
code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path``, none if it does not exist."""
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def safe_name(batch_id: str) -> str:
    """A file name for a batch id; different ids have different names, and none ends in ``.tmp``."""
    return quote(str(batch_id), safe="").replace(".", "%2E").replace("%", "=")


class Ledger:
    def __init__(self, spark: SparkSession, table_root: str):
        self.spark = spark
        self.root = table_root.rstrip("/")
        self.dir = f"{self.root}/_ledger"

    def entries(self) -> list[tuple[int, str]]:
        fs, p = _fs(self.spark, self.dir)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.endswith(".tmp") or "__" not in name:
                continue
            seq, batch = name.split("__", 1)
            out.append((int(seq), batch))
        return sorted(out)

    def has(self, batch_id: str) -> bool:
        return any(b == safe_name(batch_id) for _, b in self.entries())

    def next_seq(self) -> int:
        e = self.entries()
        return e[-1][0] + 1 if e else 0

    def latest_seq(self) -> int | None:
        e = self.entries()
        return e[-1][0] if e else None

    def record(self, seq: int, batch_id: str) -> None:
        fs, _ = _fs(self.spark, self.dir)
        jvm = self.spark._jvm
        final = jvm.org.apache.hadoop.fs.Path(f"{self.dir}/{seq:06d}__{safe_name(batch_id)}")
        tmp = jvm.org.apache.hadoop.fs.Path(f"{self.dir}/{seq:06d}__{safe_name(batch_id)}.tmp")
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(self.dir))
        fs.create(tmp, True).close()
        if not fs.rename(tmp, final):
            raise OSError(f"could not record batch {batch_id} in {self.dir}")


def step_path(table_root: str, seq: int) -> str:
    return f"{table_root.rstrip('/')}/v={seq:06d}"
