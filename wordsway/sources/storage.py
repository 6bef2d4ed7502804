"""Helpers for accessing the cluster's shared storage through the Hadoop FileSystem API."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from functools import cache
from pathlib import PurePosixPath

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder created by this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def _to_local_path(spark: SparkSession, path: str) -> str | None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return a local path that tasks can open directly, or ``None`` if access isn't guaranteed.

    Access is guaranteed for local files in local mode or under :func:`get_shared_folder`. Elsewhere
    on a cluster, the same path may point to a different disk on each executor.
    """
    local_path = _to_local_path(spark, path)
    if local_path is None or _is_local_mode(spark):
        return local_path
    checkpoint_dir = _get_checkpoint_dir(spark)
    mount = checkpoint_dir and _to_local_path(spark, checkpoint_dir)
    return (
        local_path
        if mount and PurePosixPath(local_path).is_relative_to(mount)
        else None
    )


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(hadoop_path)
    )
    if not paths:
        return []
    # Join the paths in the JVM to avoid several Py4J calls per path.
    return sorted(
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
    )


def write_json_file(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json_file(spark: SparkSession, path: str) -> dict | None:
    """Read a file written by :func:`write_json_file`. Return ``None`` if missing or incomplete."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def read_state(spark: SparkSession, folder: str) -> dict:
    """Return the latest complete state written by :func:`write_state`, or an empty dictionary."""
    states = (read_json_file(spark, f"{folder}/_state-{slot}.json") for slot in (0, 1))
    return max(filter(None, states), key=lambda state: state["sequence"], default={})


def write_state(spark: SparkSession, folder: str, content: dict) -> None:
    """Replace a folder's state, alternating between two files so a crash leaves one intact."""
    sequence = read_state(spark, folder).get("sequence", 0) + 1
    write_json_file(
        spark, f"{folder}/_state-{sequence % 2}.json", {**content, "sequence": sequence}
    )


@cache
def _create_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="wordsway-")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session that names none gets a temporary folder; on a cluster the executors
    would each write to a disk of their own.
    """
    checkpoint_dir = _get_checkpoint_dir(spark)
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _create_temp_folder()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder.

    The path is not cleaned up after the job, because the job's result still reads from it.
    """
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
