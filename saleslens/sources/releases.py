"""Sets of output folders that change together.

A job writes its outputs to new folders and then publishes them in one step,
as the next release. Readers follow the latest release, so they see all new
outputs or all old ones; a job that stops before it publishes changes nothing.
Folders of earlier releases stay, since results that were read from them may
still be in use.

A release names folders relative to its root. It may take over folders of the
one before.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

_FOLDER = "_releases"


def _path(spark: SparkSession, name: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _latest(spark: SparkSession, root: str) -> int:
    folder, fs = _path(spark, f"{root}/{_FOLDER}")
    names = [entry.getPath().getName() for entry in fs.listStatus(folder)] if fs.exists(folder) else []
    return max((int(name) for name in names if name.isdigit()), default=0)


def current_release(spark: SparkSession, root: str) -> dict[str, str]:
    """Output names and folders of the latest release; empty before the first."""
    number = _latest(spark, root)
    if not number:
        return {}
    path, fs = _path(spark, f"{root}/{_FOLDER}/{number}")
    stream = fs.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def new_folder() -> str:
    """A folder name that no release has used."""
    return f"runs/{uuid.uuid4().hex}"


def publish_release(spark: SparkSession, root: str, outputs: dict[str, str]) -> None:
    """Make ``outputs`` (name to folder) the latest release. One job at a time
    may publish below a root; a second one fails."""
    number = _latest(spark, root) + 1
    draft, fs = _path(spark, f"{root}/{_FOLDER}/.{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(json.dumps(outputs, sort_keys=True).encode()))
    stream.close()
    target, _ = _path(spark, f"{root}/{_FOLDER}/{number}")
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"another job published release {number} of {root}")
