"""Where jobs keep their outputs, and how a stage output is published all at once.

A stage is written into a fresh attempt folder next to its final name and then renamed into
place with one file-system rename, so a reader sees either the whole output or nothing. A
stopped attempt leaves only its attempt folder behind, which no reader ever opens. Nothing
here deletes a path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir``. Only a local session without that setting gets
    a fresh private folder; on a cluster the setting is required, because a folder on one
    machine is invisible to the executors on the others.
    """
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} must name a folder shared by all executors"
            )
        path = tempfile.mkdtemp(prefix="tallybayes-")
        spark.conf.set(CHECKPOINT_DIR_KEY, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_attempt(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` into a fresh attempt folder beside ``path``; nothing reads it yet."""
    attempt = f"{path}.attempt-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if fmt == "parquet":
        writer.parquet(attempt)
    elif fmt == "text":
        writer.text(attempt)
    else:
        raise ValueError(f"unsupported stage format {fmt!r}")
    return attempt


def publish(spark: SparkSession, attempt: str, path: str) -> str:
    """Make a finished attempt the stage output with one rename."""
    fs, src = _fs(spark, attempt)
    _, dst = _fs(spark, path)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(dst):
        raise FileExistsError(f"stage output {path} was published by another run")
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {attempt} as {path}")
    return path


def write_stage(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` to ``path`` atomically: into an attempt folder, then one rename.

    Fails if ``path`` already holds a published output; callers decide whether to skip a
    completed stage (see ``stage_done``).
    """
    return publish(df.sparkSession, write_attempt(df, path, fmt), path)


def stage_done(spark: SparkSession, path: str) -> bool:
    """A stage is complete once its published folder exists (it appears by one rename)."""
    return exists(spark, path)


def read_stage(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    return spark.read.text(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so lost executors never force a
    recomputation from the raw input (and long iterative plans stay short)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    Used where one intermediate result feeds several branches of a plan (the term counts
    feed the term table, the document counts and the vocabulary): it is computed once, and
    a lost executor re-reads it instead of recomputing it from the raw lines.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, name)}/{name}"
    write_stage(df, path)
    return read_stage(spark, path)
