"""Spark session setup and distribution of the package to executors."""

import gc
import io
import os
import weakref
import zipfile
from collections.abc import Mapping
from functools import cache
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

from claimfold.storage import new_scratch_path, write_bytes

# The JVM does not JIT-compile methods over 8000 bytes, and whole-stage codegen exceeds that on
# policy tables. This limit makes Spark run those operators separately, several times faster.
WIDE_ROW_DEFAULTS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SESSION_DEFAULTS = {
    **WIDE_ROW_DEFAULTS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    # Clean up checkpoints that no DataFrame references. Long training runs rely on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Over TCP, every short Python task waits 40 ms for an ACK, half the time of a boosting scan. Unix
# domain sockets are opt-in on clusters, where executor paths can exceed the socket path limit.
LOCAL_DEFAULTS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}

# Just under the largest allocation that glibc retains for reuse (its maximum mmap threshold).
_REUSED_BYTES = 31 * 2**20

_contexts_with_package = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; ``settings`` override them."""
    builder = SparkSession.builder.appName("claimfold")
    if master:
        builder = builder.master(master)
        if master.partition("[")[0] == "local":
            builder = builder.config(map=LOCAL_DEFAULTS)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def tune_for_wide_rows(spark: SparkSession) -> None:
    """Apply the wide-row defaults to an externally created session."""
    set_defaults(spark, WIDE_ROW_DEFAULTS)


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting that is not already configured on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@cache
def prepare_worker() -> None:
    """Tune GC and memory allocation once per Python worker to reduce per-task overhead."""
    # Exclude imported modules from the garbage collection that runs after every task.
    gc.freeze()
    # Allocate and free a large array so smaller ones reuse memory instead of mapping new pages.
    np.empty(_REUSED_BYTES, np.uint8)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    # If the package is not a directory, it came from an archive that Spark already distributes.
    if context in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = new_scratch_path(spark, package_dir.name) + ".zip"
    write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_package.add(context)
