"""Session settings and the shared workspace folder.

Jobs that persist results (stream sinks, checkpoints, merged tables) write
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder is
shared storage on a cluster, so every executor and a restarted driver can reach
it.  Only when a *local* session has no such setting does the library create a
private folder, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    A local session without one gets a private folder; a cluster session
    without one is an error, because executor-local folders do not survive
    executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        ctx_dir = spark.sparkContext.getCheckpointDir()
        if ctx_dir:
            # The context appends a random child folder; its parent is the configured root.
            root = ctx_dir.rsplit("/", 1)[0]
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage "
            "so that checkpoints and result tables survive executor loss"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="tallyflow-")
        spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/tallyflow/{job}/{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def path_is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
