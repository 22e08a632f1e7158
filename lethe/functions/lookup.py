"""Subject lookups: the batch of accounts being erased, joined against big tables.

A batch is materialised once, so its row count is known before any table is
planned against it.  Below ``broadcast_rows`` the lookup side is broadcast and
every rule becomes a map-side hash join, which also sidesteps skew on hot staff
or patron ids.  Above it the join is shuffled, and adaptive execution splits
skewed partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.session import checkpoint

# About 16 bytes per (src, dest) pair: 4 million pairs stay under 64 MB.
DEFAULT_BROADCAST_ROWS = 4_000_000


@dataclass
class SubjectSet:
    """Materialised ``(src_usr, dest_usr)`` pairs with a known size."""

    df: DataFrame
    rows: int
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS

    @classmethod
    def materialize(cls, subjects: DataFrame,
                    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                    checkpointed: bool = False) -> "SubjectSet":
        """Freeze ``subjects`` and count them.  ``checkpointed`` says the
        frame is already a checkpoint, so it is only counted."""
        pairs = subjects.select(F.col("src_usr").cast("long").alias("src_usr"),
                                F.col("dest_usr").cast("long").alias("dest_usr"))
        frozen = pairs if checkpointed else checkpoint(pairs)
        return cls(frozen, frozen.count(), broadcast_rows)

    @property
    def small(self) -> bool:
        return self.rows <= self.broadcast_rows

    def _hint(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.small else df

    def pairs(self, src: str, dest: str) -> DataFrame:
        """The mapping with fresh column names, ready to join."""
        return self._hint(self.df.select(F.col("src_usr").alias(src), F.col("dest_usr").alias(dest)))

    def ids(self, name: str) -> DataFrame:
        return self._hint(self.df.select(F.col("src_usr").alias(name)))

    def dests(self, name: str) -> DataFrame:
        return self._hint(self.df.select(F.col("dest_usr").alias(name)).distinct())


def as_subject_set(subjects) -> SubjectSet:
    """Accept a :class:`SubjectSet` or a plain DataFrame of subjects."""
    if isinstance(subjects, SubjectSet):
        return subjects
    return SubjectSet.materialize(subjects)


def small_side(df: DataFrame, limit: int = 100_000) -> DataFrame:
    """A materialised ``df``, marked for a broadcast join if it has at most ``limit`` rows."""
    return F.broadcast(df) if df.count() <= limit else df


def scalar_of(aggregate: DataFrame):
    """The single value of a one-row, one-column aggregate, as a Python value.

    Used for global figures such as the largest existing id, so that they
    enter plans as literals instead of being joined to every row.
    """
    return aggregate.first()[0]
