"""Setup for operators that run Python UDFs on the executors."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

_PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable by Python workers and limit the Arrow batch size.

    The package root is appended to the workers' ``PYTHONPATH``, which works on a single machine or a shared
    mount. Otherwise, install the package on the executors or submit it with ``--py-files``. A batch size
    already configured on the session is not overridden.
    """
    environment = spark.sparkContext.environment
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _PACKAGE_ROOT not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, _PACKAGE_ROOT])
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def iter_strings(column: pa.Array) -> Iterator[str]:
    """Iterate lazily over a string column to avoid holding the batch in memory twice. Nulls become empty strings."""
    return (value.as_py() or "" for value in column)
