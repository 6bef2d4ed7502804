"""Track the completed outputs of a long-running job so that it can be resumed."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from wordsway.sources import storage

log = logging.getLogger(__name__)


class OutputFolder:
    """A folder of named outputs, each of which gets a completion marker once fully written.

    A marker records the attempt that wrote the output and the versions of its dependencies. A
    fresh run starts a new attempt, which invalidates all earlier markers; ``resume`` continues
    the last attempt, provided that ``parameters`` are unchanged.
    """

    def __init__(
        self, spark: SparkSession, folder: str, parameters: str, resume: bool
    ) -> None:
        self._spark, self._folder = spark, folder
        attempt = (
            storage.read_json_file(spark, self.path("_attempt.json"))
            if resume
            else None
        )
        if attempt is None:
            attempt = {"id": uuid.uuid4().hex, "parameters": parameters}
            storage.write_json_file(spark, self.path("_attempt.json"), attempt)
        elif attempt["parameters"] != parameters:
            raise ValueError(
                f"Can't resume in {folder}: it was started with other parameters"
            )
        self._attempt = attempt["id"]
        self._versions: dict[str, str] = {}

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self._folder}/{name}"

    def produce(
        self, name: str, write: Callable[[str], dict | None], *dependencies: str
    ) -> dict:
        """Call ``write(path)``, which must overwrite existing data, unless the output is complete.

        An output becomes stale when any of its ``dependencies`` is rewritten. Whether or not the
        write is skipped, return its duration in ``seconds`` and any metadata ``write`` returned.
        """
        marker_path = self.path(f"{name}/_finished.json")
        lineage = [
            self._attempt,
            *(self._versions[dependency] for dependency in dependencies),
        ]
        metadata = storage.read_json_file(self._spark, marker_path)
        if metadata is not None and metadata["origin"] == lineage:
            log.info("Keeping the finished output %s", name)
        else:
            start_time = time.perf_counter()
            metadata = write(self.path(name)) or {}
            seconds = time.perf_counter() - start_time
            metadata |= {
                "origin": lineage,
                "version": uuid.uuid4().hex,
                "seconds": seconds,
            }
            storage.write_json_file(self._spark, marker_path, metadata)
            log.info("Wrote %s in %.1f s", name, seconds)
        self._versions[name] = metadata["version"]
        return metadata
