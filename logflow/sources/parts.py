"""Atomic writes on plain Parquet.

Each write goes to its own directory, called a part, and becomes visible only once its marker file
exists. An interrupted job leaves a part without a marker, which readers ignore. A writer deletes
the markers of its own parts after compacting them, so a reader lists only a few dozen names.

A superseded part stays on disk for a grace period, because a reader may have just listed it.
"""

import re
import time
import uuid
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from logflow.sources.files import Location
from logflow.sources.tables import empty_table

# Number of same-level parts that triggers compaction, so that a reader opens only a few dozen.
FOLD_AT = 16
# Maximum time a reader may take between listing the parts and finishing its query.
GRACE_PERIOD = timedelta(minutes=15)

Tables = Mapping[str, DataFrame]

_PUBLISHED = "_published"
_RETIRED = "_retired"
_WITHDRAWN = "_withdrawn"
_PART_NAME_PATTERN = re.compile(r"\d+-\d+-\w+")


class PartFolder:
    """A directory of parts, each containing one or more named tables published atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._own_parts: set[str] = set()
        self._withdrawn: deque[tuple[float, str]] = deque()

    def exists(self) -> bool:
        """Return whether any part has been published."""
        return not self._root.is_file() and self._marker(_PUBLISHED).exists()

    def live(self) -> list[str]:
        """List the parts that are published and not retired."""
        # A part is retired after its replacement is published, so list retired first to miss no data.
        retired = set(self.retired())
        return sorted(set(self._marker(_PUBLISHED).children()) - retired)

    def retired(self) -> list[str]:
        """List the parts superseded by another writer. They are no longer read."""
        return sorted(self._marker(_RETIRED).children())

    def read(self, parts: Sequence[str], table_name: str, schema: str) -> DataFrame:
        """Read ``table_name`` from the given parts."""
        if not parts:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{p}/{table_name}" for p in parts)
        )

    def holding(self, parts: Sequence[str], table_name: str) -> list[str]:
        """Filter ``parts`` to those that contain ``table_name``."""
        return [
            part for part in parts if (self._root / f"{part}/{table_name}").exists()
        ]

    def publish(
        self,
        tables: Mapping[str, DataFrame | Location],
        number: int,
        replaced_parts: Sequence[str] = (),
        level: int = 0,
    ) -> str:
        """Write and publish a part and return its name, which encodes ``number`` (see ``number_of``).

        A table may also be a directory staged by this run, which is moved into the part. Replaced
        parts are retired one at a time afterwards, so readers must tolerate duplicate rows.
        """
        part = f"{number:020d}-{level}-{uuid.uuid4().hex[:12]}"
        for name, source in tables.items():
            if isinstance(source, Location):
                (self._root / part).make_folder()
                source.move_to(self._root / f"{part}/{name}")
            else:
                source.write.parquet(f"{self.path}/{part}/{name}")
        self._marker(_PUBLISHED, part).touch()
        self._own_parts.add(part)
        self.retire(replaced_parts)
        return part

    def retire(self, parts: Sequence[str]) -> None:
        """Hide parts from readers. Any rows still needed must already have been republished."""
        for part in parts:
            if part in self._own_parts:
                self._marker(_PUBLISHED, part).remove()
                self._marker(_WITHDRAWN, part).touch()
                self._own_parts.remove(part)
                self._withdrawn.append((time.monotonic(), part))
            else:
                self._marker(_RETIRED, part).touch()

    def sweep(self, grace: timedelta = GRACE_PERIOD) -> None:
        """Delete this writer's own parts that it superseded at least ``grace`` ago."""
        while (
            self._withdrawn
            and self._withdrawn[0][0] <= time.monotonic() - grace.total_seconds()
        ):
            _, part = self._withdrawn.popleft()
            (self._root / part).remove()
            self._marker(_WITHDRAWN, part).remove()

    def expired(self, grace: timedelta = GRACE_PERIOD) -> list[str]:
        """List the paths of parts superseded at least ``grace`` ago, along with their markers.

        They were left by other runs, so this run does not delete them. The directory's owner may
        delete them in sorted order.
        """
        cutoff_ms = (time.time() - grace.total_seconds()) * 1000
        names = (
            name
            for kind in (_RETIRED, _WITHDRAWN)
            for part in filter(
                _PART_NAME_PATTERN.fullmatch, self._marker(kind).children()
            )
            if self._marker(kind, part).modified() <= cutoff_ms
            for name in (part, f"{_PUBLISHED}/{part}", f"{kind}/{part}")
        )
        return sorted(
            f"{self.path}/{name}" for name in names if (self._root / name).exists()
        )

    def fold(
        self, parts: Sequence[str], merge_fn: Callable[[list[str]], Tables]
    ) -> list[str]:
        """Run tiered compaction on ``parts`` and return the resulting parts.

        Once a level has ``FOLD_AT`` parts, they are merged into one part at the next level, so each
        row is rewritten only a logarithmic number of times.
        """
        parts, level = list(parts), 0
        while (
            len(
                level_parts := [
                    part for part in parts if _parse_part_level(part) == level
                ]
            )
            >= FOLD_AT
        ):
            level += 1
            parts = [part for part in parts if part not in level_parts]
            # Another process may have replaced some of these parts in the meantime.
            if level_parts := sorted(filter(self._is_live, level_parts)):
                parts.append(
                    self.publish(
                        merge_fn(level_parts),
                        number_of(level_parts[-1]),
                        level_parts,
                        level,
                    )
                )
        return parts

    def _is_live(self, part: str) -> bool:
        is_published, is_retired = (
            self._marker(kind, part).exists() for kind in (_PUBLISHED, _RETIRED)
        )
        return is_published and not is_retired

    def _marker(self, kind: str, part: str = "") -> Location:
        return self._root / f"{kind}/{part}"

    @cached_property
    def _root(self) -> Location:
        return Location(self.spark, self.path)


def number_of(part: str) -> int:
    """Parse the sequence number from a part name. A compacted part has the highest of its inputs."""
    return int(part.rpartition("/")[2].split("-")[0])


def _parse_part_level(part: str) -> int:
    return int(part.split("-")[1])
