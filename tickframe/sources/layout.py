"""Table partition layout: one directory per UTC date, with large days hash-partitioned by asset into parts.

A part's name encodes its index and the part count, as in ``utc_date=2024-03-08/asset_part=5of8``, so the count can be
inferred from a listing and can vary by day. Counts are powers of two, so a growing day is repartitioned only after it
doubles in size. Spark requires all files in a table to be at the same depth, so once any day has parts, unsplit days
use the single part ``0of1``. A leaf is an innermost partition directory, relative to the table root.
"""

import math
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.sources.folders import Folder

DAY, PART = "utc_date", "asset_part"

# Once a leaf has this many more files than its size requires, the next append compacts it.
MAX_SMALL_FILES = 8


class Usage(NamedTuple):
    """File count and total size of a set of data files."""

    n_files: int
    n_bytes: int

    @classmethod
    def of(cls, leaf: Folder) -> "Usage":
        return cls(len(leaf.names()), leaf.size())

    @classmethod
    def total(cls, usages: Collection["Usage"]) -> "Usage":
        return cls(
            sum(usage.n_files for usage in usages),
            sum(usage.n_bytes for usage in usages),
        )

    def is_scattered(self, target_bytes: int, n_extra_files: int = 1) -> bool:
        """Return whether files average under half the target size, excluding ``n_extra_files`` from the count."""
        return (self.n_files - n_extra_files) * target_bytes > 2 * self.n_bytes


@dataclass(frozen=True)
class Layout:
    """A table's partitioning: whether it has asset parts, and the part count per day. Unlisted days have one part."""

    has_parts: bool = False
    counts: Mapping[date, int] = field(default_factory=dict)

    @classmethod
    def of(cls, table: Folder, days: Collection[date] = ()) -> "Layout":
        """Infer the layout of the given days from the table's directories."""
        first_entry = next(
            (entry for name in table.names() for entry in (table / name).names()), ""
        )
        if not first_entry.startswith(f"{PART}="):
            return cls()
        return cls(
            True,
            {
                day: _place(part)[1]
                for day in days
                for part in (table / day_folder(day)).names()[:1]
            },
        )

    @property
    def levels(self) -> list[str]:
        return [DAY, PART] if self.has_parts else [DAY]

    def n_parts(self, day: date) -> int:
        return self.counts.get(day, 1)

    def leaves(self, table: Folder, day: date) -> list[str]:
        """List the table's leaf partitions for ``day``."""
        day_dir = day_folder(day)
        return (
            [f"{day_dir}/{part}" for part in (table / day_dir).names()]
            if self.has_parts
            else [day_dir]
        )

    def add_part(self, df: DataFrame) -> DataFrame:
        """Add the ``asset_part`` partition column, derived from each row's asset and date, if the table has parts."""
        if not self.has_parts:
            return df
        n_parts = F.lit(1)
        for count in set(self.counts.values()) - {1}:
            days = [day for day in self.counts if self.counts[day] == count]
            n_parts = F.when(F.col(DAY).isin(days), count).otherwise(n_parts)
        return df.withColumn(
            PART, F.concat_ws("of", F.pmod(F.xxhash64("asset"), n_parts), n_parts)
        )

    def leaf_column(self) -> Column:
        """Return an expression that builds a row's leaf path from its partition columns."""
        return F.concat_ws(
            "/",
            *(
                F.concat(F.lit(f"{level}="), F.col(level).cast("string"))
                for level in self.levels
            ),
        )

    def successor(self, leaf: str) -> str:
        """Map ``leaf`` to its target leaf in this layout. Its day must have had at least as many parts before."""
        day = day_of(leaf)
        index = _place(leaf)[0] % self.n_parts(day) if "/" in leaf else 0
        return (
            f"{day_folder(day)}/{PART}={index}of{self.n_parts(day)}"
            if self.has_parts
            else leaf
        )


def day_folder(day: date) -> str:
    return f"{DAY}={day.isoformat()}"


def day_of(folder: str) -> date:
    return date.fromisoformat(folder.partition("/")[0].removeprefix(f"{DAY}="))


def grow_part_count(n_parts: int, day_bytes: int, max_part_bytes: int) -> int:
    """Increase a day's part count if its parts average over ``max_part_bytes``, leaving room for the data to double."""
    if day_bytes <= n_parts * max_part_bytes:
        return n_parts
    return 1 << (math.ceil(2 * day_bytes / max_part_bytes) - 1).bit_length()


def shrink_part_count(n_parts: int, day_bytes: int, target_bytes: int) -> int:
    """Reduce a day's part count until the average part fills at least one file of the target size."""
    return min(n_parts, 1 << (max(day_bytes // target_bytes, 1).bit_length() - 1))


def compute_target_file_counts(
    usage_by_leaf: Mapping[str, Usage], layout: Layout, target_bytes: int
) -> dict[str, int]:
    """Map existing leaves to ``layout`` and return how many files of about ``target_bytes`` each target leaf needs."""
    bytes_by_leaf = Counter()
    for leaf, usage in usage_by_leaf.items():
        bytes_by_leaf[layout.successor(leaf)] += usage.n_bytes
    return {
        leaf: max(round(n_bytes / target_bytes), 1)
        for leaf, n_bytes in bytes_by_leaf.items()
    }


def add_part_level(table: Folder) -> None:
    """Move files stored directly under each date partition into its ``0of1`` part, without rewriting them."""
    for day in table.names():
        for name in (table / day).names():
            if not name.startswith(f"{PART}="):
                (table / day / name).move_to(
                    table / Layout(has_parts=True).successor(day) / name
                )


def _place(part: str) -> tuple[int, int]:
    """Parse a part name into its index and its day's part count."""
    index, separator, count = part.rpartition("=")[2].partition("of")
    if not separator:
        raise ValueError(
            f"{part} doesn't say how many parts its day has; import the table into a new one"
        )
    return int(index), int(count)
