"""lethe: patron retention and erasure as Spark DataFrame jobs.

The library finds accounts that have outlived their library's retention period
and hold no open obligations, stages them in one review bucket per library,
applies the libraries' review decisions, and erases the approved accounts in a
single batch across every related table.  Each step is a function from
DataFrames to DataFrames; the jobs in :mod:`lethe.plans` chain them, write new
snapshots and never modify their input.
"""

from lethe.policy import (
    DEFAULT_AS_OF,
    PURGE_BUCKET_PREFIX,
    ErasureDefaults,
    RetentionPolicy,
)

__all__ = [
    "DEFAULT_AS_OF",
    "PURGE_BUCKET_PREFIX",
    "ErasureDefaults",
    "RetentionPolicy",
]
