"""Hadoop file system helpers and scratch storage shared by all executors."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from review_lakehouse.session import is_single_machine

_owned_folders: set[str] = set()
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the target equals, contains or is inside the source, since overwriting it would alter the input."""
    source_prefix, target_prefix = (
        qualify_path(spark, path).rstrip("/") + "/" for path in (source, target)
    )
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"the target {target} overlaps the source {source}")


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_owned_folder(df: DataFrame, folder: str) -> None:
    """Write Parquet with a ``_SUCCESS`` marker and track the folder so this run can delete it later.

    The folder must not already exist.
    """
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        folder
    )
    _owned_folders.add(qualify_path(df.sparkSession, folder))


def remove_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete a folder only if this run created it with :func:`write_owned_folder`."""
    qualified_path = qualify_path(spark, folder)
    if qualified_path not in _owned_folders:
        return False
    _owned_folders.remove(qualified_path)
    fs, hadoop_path = _resolve(spark, qualified_path)
    return fs.delete(hadoop_path, True)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path in the shared folder named by ``spark.checkpoint.dir``.

    The path lies in a uniquely named folder that is made here and removed when the application ends.
    Only a single-machine session may leave the setting out.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_single_machine(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(
            tempfile.mkdtemp(prefix="review-lakehouse-")
        )
        root = spark.sparkContext.getCheckpointDir()
    fs, folder = _resolve(spark, f"{root}/{label}-{uuid.uuid4().hex}")
    fs.mkdirs(folder)
    fs.deleteOnExit(folder)
    return f"{fs.makeQualified(folder).toString()}/{label}"


def materialize(
    df: DataFrame, label: str, replacing: DataFrame | None = None
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
    Iterative jobs pass their previous result as ``replacing``, which is released after the write.
    """
    path = new_scratch_path(df.sparkSession, label)
    write_owned_folder(df, path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _scratch_tables[materialized_df] = path
    if replacing is not None:
        release_materialized(replacing)
    return materialized_df


def release_materialized(df: DataFrame) -> None:
    """Delete the scratch files of a DataFrame returned by :func:`materialize`. No-op for other DataFrames."""
    if df in _scratch_tables:
        remove_if_owned(df.sparkSession, _scratch_tables.pop(df))
