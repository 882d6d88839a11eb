"""Where jobs keep intermediate data: under the session's checkpoint folder.

On a cluster ``spark.checkpoint.dir`` must name a folder every executor
can reach (HDFS, object storage).  Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set on the context if needed.

    Reads ``spark.checkpoint.dir``; when it is unset and the master is
    local, a temporary folder is created and used.  A cluster session
    without the setting is an error, because a machine-local folder would
    not be shared by the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return configured or current
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="ontime-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/ontime-{purpose}-{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created (staging data after a commit)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match a pattern."""
    fs, p = _fs_path(spark, pattern)
    return [f.getPath().toString() for f in fs.globStatus(p) or []]


def create_whole(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with its text in one step; False if there is one already."""
    jvm = spark.sparkContext._jvm
    folder, name = path.rsplit("/", 1)
    fs, draft = _fs_path(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(text.encode())
    out.close()
    draft, target = fs.makeQualified(draft), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path))
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    # No option to overwrite, so renaming fails if the file exists.
    options = spark.sparkContext._gateway.new_array(getattr(jvm, "org.apache.hadoop.fs.Options$Rename"), 0)
    try:
        context.rename(draft, target, options)
        return True
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
