"""A table backed by plain Parquet that incrementally merges numbered batches of changes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wordsway.execution import create_local_df
from wordsway.sources import storage


class _Segment(NamedTuple):
    batch: int
    tier: int


@dataclass(frozen=True)
class MergeTable:
    """A merge-on-read table that applies ``merge`` across all committed batches.

    ``merge`` reduces rows of ``schema`` to one per key, for example by keeping the highest revision
    or by summing counts. It must be associative: how rows were batched must not affect the result.

    A commit writes one new segment folder and then a manifest of live segments, so its cost scales
    with batch size rather than table history, and readers never see a failed commit. Whenever a
    tier reaches ``fan_in`` segments, they are compacted into one segment of the next tier, which
    keeps read and write amplification logarithmic in the number of batches. A writer deletes the
    superseded segments it wrote itself, but only at its next compaction, so that in-flight reads
    can finish. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    fan_in: int = 8
    _written: set[_Segment] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or ``None`` if there are no commits."""
        return max((seg.batch for seg in self._live_parts()), default=None)

    def read(self) -> DataFrame:
        """Return the merged rows. Filters on the key are still pushed down to the Parquet scan."""
        return self.merge(self.read_unmerged())

    def read_unmerged(self) -> DataFrame:
        """Return the stored rows without merging, so a key may appear more than once."""
        return self._scan(self._live_parts())

    def commit(self, batch_id: int, changes: DataFrame) -> bool:
        """Commit a batch and return whether it was new. IDs must increase; replays are ignored."""
        live = self._live_parts()
        if live and batch_id <= live[-1].batch:
            return False
        tier = 0
        while sum(seg.tier == tier for seg in live) >= self.fan_in - 1:
            tier += 1
        if tier:
            changes = changes.unionByName(
                self._scan([seg for seg in live if seg.tier < tier])
            )
            for superseded in self._written - set(live):
                storage.delete(self.spark, self._path(superseded))
                self._written.remove(superseded)
        new_segment = _Segment(batch_id, tier)
        self.merge(changes).write.parquet(self._path(new_segment), mode="overwrite")
        self._written.add(new_segment)
        segments = [*(seg for seg in live if seg.tier >= tier), new_segment]
        storage.write_state(self.spark, self.folder, {"parts": segments})
        return True

    def superseded_folders(self) -> list[str]:
        """List folders superseded by compaction. Retention jobs may delete them once reads end."""
        live, segments = self._live_parts(), {}
        for path in storage.matching_paths(self.spark, f"{self.folder}/batch-*-tier-*"):
            _, batch_id, _, tier = path.rsplit("-", 3)
            segments[path] = _Segment(int(batch_id), int(tier))
        latest_id = live[-1].batch if live else -1
        return [
            path
            for path, seg in segments.items()
            if seg.batch < latest_id and seg not in live
        ]

    def _path(self, segment: _Segment) -> str:
        return f"{self.folder}/batch-{segment.batch}-tier-{segment.tier}"

    def _live_parts(self) -> list[_Segment]:
        """Return the segments listed in the manifest, oldest first."""
        manifest = storage.read_state(self.spark, self.folder)
        return [_Segment(*entry) for entry in manifest.get("parts", [])]

    def _scan(self, segments: list[_Segment]) -> DataFrame:
        if not segments:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._path, segments))
