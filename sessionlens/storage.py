"""Where jobs keep tables and models between steps.

Jobs write intermediate tables and model artefacts under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared, fault-tolerant file
system on a real cluster).  Only a single-machine session without one, as in
local tests, gets a fresh scratch folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: Folders that this process wrote, by the table read back from them.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

#: Tables that the innermost :func:`discarding` block deletes.
_passing: ContextVar[list[DataFrame] | None] = ContextVar("_passing", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; without
    one this raises.  A single-machine session gets a new scratch folder.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="sessionlens-")
        context.setCheckpointDir(path)
        path = context.getCheckpointDir()
    return path.rstrip("/")


def stored(df: DataFrame, kind: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet in a new shared folder and return the table read back.

    This cuts the lineage: later jobs reread the files instead of recomputing,
    also when executors are lost.  ``options`` go to the Parquet writer.
    :func:`discard` deletes the table again.
    """
    path = run_dir(df.sparkSession, kind)
    df.write.options(**options).parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[table] = path
    if (passing := _passing.get()) is not None:
        passing.append(table)
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` returned, once everything made from them is stored itself.

    Any other frame, such as one over an input table, is left alone.
    """
    for table in tables:
        path = _written.pop(table, None)
        if path:
            place = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


@contextmanager
def discarding() -> Iterator[list[DataFrame]]:
    """Delete the tables that :func:`stored` writes in this block when it ends.

    Whatever is made from them must be stored in the block, by :func:`publish` or as a file.
    A table taken out of the yielded list stays.
    """
    passing: list[DataFrame] = []
    token = _passing.set(passing)
    try:
        yield passing
    finally:
        _passing.reset(token)
        discard(*passing)


def data_fingerprint(spark: SparkSession, *paths: str, settings: str = "") -> str:
    """Short key for input tables and settings: every file's name, size and time of change.

    Artefacts are stored under this key, so one made from other files, or with
    other settings, is never reused.  Files are listed by the input's own file
    system, local or not.
    """
    digest = hashlib.sha1(settings.encode())
    for p in paths:
        found = [f"{name}:{size}:{changed}" for changed, name, size in _files(spark, p)]
        digest.update("\n".join([p, *sorted(found)]).encode())
    return digest.hexdigest()[:16]


def _files(spark: SparkSession, path: str) -> list[tuple[int, str, int]]:
    """Time of change, name and size of all files under ``path``."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(place, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append((status.getModificationTime(), str(status.getPath()), status.getLen()))
    return found


def stream_dir(spark: SparkSession, kind: str, path: str) -> str:
    """Stable folder for the progress of ``kind`` over a log that grows by new files.

    It is named after the log's oldest file, so a restarted job finds its
    progress, while a log that was replaced starts anew.
    """
    first = min(_files(spark, path), default=None)
    name = hashlib.sha1(f"{path}\n{first}".encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/sessionlens/streams/{kind}-{name}"


def artefact_dir(spark: SparkSession, kind: str, *inputs: str, settings: str = "") -> str:
    """Stable folder for the versions of an artefact of ``kind`` derived from ``inputs``."""
    return f"{shared_dir(spark)}/sessionlens/{kind}/{data_fingerprint(spark, *inputs, settings=settings)}"


def new_version(folder: str) -> str:
    """A fresh folder for one more version of an artefact; earlier ones stay for their readers."""
    return f"{folder}/{uuid.uuid4().hex[:12]}"


def set_current(spark: SparkSession, folder: str, version: str) -> None:
    """Name the finished version that :func:`current` returns from now on."""
    write_json(spark, {"version": version}, f"{folder}/current")


def current(spark: SparkSession, folder: str) -> str | None:
    """The last finished version of an artefact, if any."""
    return read_json(spark, f"{folder}/current")["version"] if path_exists(spark, f"{folder}/current/_SUCCESS") else None


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the current version of a stored table and return the table read back.

    Frames over earlier versions keep working, as no version is ever replaced.
    """
    version = new_version(folder)
    df.write.parquet(version)
    set_current(df.sparkSession, folder, version)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def run_dir(spark: SparkSession, kind: str) -> str:
    """A new folder for one run of a job (streaming checkpoints, outputs)."""
    return f"{shared_dir(spark)}/sessionlens/runs/{kind}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the cluster uses."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_json(spark: SparkSession, obj, path: str) -> None:
    """Write a small JSON document as a one-line text table (replacing it)."""
    import json

    spark.createDataFrame([(json.dumps(obj, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def read_json(spark: SparkSession, path: str):
    import json

    return json.loads(spark.read.text(path).collect()[0]["value"])
