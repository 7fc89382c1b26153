"""Utilities for shared cluster storage, checkpoints and versioned outputs.

Data that must outlive an executor is stored under ``spark.checkpoint.dir``. Paths are resolved
through the Hadoop FileSystem API, so they may point to HDFS or an object store.

An output is a directory of versions ``v000001``, ``v000002`` and so on. The latest version with
a commit marker is the current one, so a partial write has no effect and a job can replace a table
that it also reads. Cleanup of superseded versions is left to the storage retention policy.
"""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
COMMIT_MARKER = "_COMMITTED"
METADATA_FILE = "description.json"

_VERSION_WIDTH = 6
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_WIDTH


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors and ensure that Spark checkpoints into it.

    Only local mode may leave it unconfigured, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="claimfold-")
    fs, path = _resolve_hadoop_path(spark, folder)
    if not (sc.getCheckpointDir() or "").startswith(str(fs.makeQualified(path))):
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return join_path(ensure_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a reliable checkpoint, truncating its lineage."""
    ensure_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_to_parquet(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet, which is much smaller than a checkpoint for wide rows."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "columns")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def join_path(folder: str, *parts: str) -> str:
    """Join path components, preserving any URI scheme."""
    return "/".join([str(folder).rstrip("/"), *parts])


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield an unused path for the next version of an output and commit it on success."""
    versions = [
        int(path.getName()[1:]) for path in _glob_paths(spark, folder, _VERSION_GLOB)
    ]
    path = join_path(folder, f"v{max(versions, default=0) + 1:0{_VERSION_WIDTH}d}")
    yield path
    write_bytes(spark, join_path(path, COMMIT_MARKER), b"")


def get_current_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version, or None if there is none."""
    markers = _glob_paths(spark, folder, _VERSION_GLOB, COMMIT_MARKER)
    return max(
        (join_path(folder, marker.getParent().getName()) for marker in markers),
        default=None,
    )


def iter_current_versions(
    spark: SparkSession, parent_dir: str
) -> Iterator[tuple[str, str]]:
    """Yield (name, current path) per committed output in ``parent_dir``, by descending name."""
    for folder in _glob_paths(spark, parent_dir, "*"):
        name = folder.getName()
        if path := get_current_version(spark, join_path(parent_dir, name)):
            yield name, path


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the names in ``folder`` that match a glob pattern."""
    return [path.getName() for path in _glob_paths(spark, folder, pattern)]


def write_metadata(spark: SparkSession, folder: str, metadata: dict) -> None:
    """Write metadata, such as the settings of a fitted model, to a JSON file in ``folder``."""
    write_bytes(
        spark, join_path(folder, METADATA_FILE), json.dumps(metadata, indent=2).encode()
    )


def read_metadata(spark: SparkSession, folder: str) -> dict:
    """Read the metadata written by :func:`write_metadata`."""
    fs, metadata_path = _resolve_hadoop_path(spark, join_path(folder, METADATA_FILE))
    if not fs.exists(metadata_path):
        raise FileNotFoundError(
            f"{folder} is missing or incomplete: it has no {METADATA_FILE}."
        )
    stream = fs.open(metadata_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def _glob_paths(spark: SparkSession, folder: str, *patterns: str) -> Iterator:
    """Yield the paths under ``folder`` that match the glob, in descending order."""
    fs, pattern = _resolve_hadoop_path(spark, join_path(folder, *patterns))
    statuses = fs.globStatus(pattern) or []
    for index in reversed(range(len(statuses))):
        yield statuses[index].getPath()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
