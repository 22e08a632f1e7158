"""Parameters of a retention round.

Everything that the original workflow hard-coded (retention years, the patron
group, the lost status, the bucket prefix, the stand-in account, column
defaults) is a parameter here, with the consortium's values as defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone
from types import MappingProxyType
from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Natural evaluation date of a round: the start of 2027, UTC.
DEFAULT_AS_OF = datetime(2027, 1, 1, tzinfo=timezone.utc)

# Name prefix that marks a bucket as a purge bucket (case-sensitive).
PURGE_BUCKET_PREFIX = "Purge Eligible - "

# Text that erased accounts carry in their names; such accounts are never
# candidates again.
ERASURE_MARKER = "PURGED"

# Candidates belong to a direct child group of this permission group.
PATRON_PARENT_GROUP = 2

# Copy status that means "lost".
LOST_STATUS = 3

# Account that inherits an erased account's references.
DEFAULT_STAND_IN = 1

# Owner of newly created purge buckets.
DEFAULT_BUCKET_OWNER = 1


def as_utc(ts: datetime) -> datetime:
    """Return ``ts`` as an aware UTC datetime (naive values are taken as UTC)."""
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def minus_years(ts: datetime, years: int) -> datetime:
    """Calendar subtraction of whole years; 29 February falls to 28 February."""
    ts = as_utc(ts)
    year = ts.year - years
    try:
        return ts.replace(year=year)
    except ValueError:
        return ts.replace(year=year, day=28)


@dataclass(frozen=True)
class RetentionPolicy:
    """Retention years per library, matched on the exact shortname.

    Children of a library do not inherit its period.
    """

    default_years: int = 5
    years_by_shortname: Mapping[str, int] = field(
        default_factory=lambda: MappingProxyType({"ROCKVL": 8})
    )

    def year_values(self) -> list[int]:
        return sorted({self.default_years, *self.years_by_shortname.values()})

    def years_column(self, shortname: Column) -> Column:
        expr = None
        for name, years in self.years_by_shortname.items():
            cond = shortname == F.lit(name)
            expr = F.when(cond, F.lit(years)) if expr is None else expr.when(cond, F.lit(years))
        default = F.lit(self.default_years)
        return (default if expr is None else expr.otherwise(default)).cast("int")

    def cutoff(self, as_of: datetime, years: int) -> datetime:
        return minus_years(as_of, years)

    def cutoff_column(self, years: Column, as_of: datetime) -> Column:
        """Cutoff timestamp for a column of retention years.

        The few distinct year values are resolved on the driver, so the
        comparison against activity times is a plain literal comparison that
        Parquet filter pushdown understands.
        """
        expr = None
        for y in self.year_values():
            lit_ts = F.lit(self.cutoff(as_of, y))
            expr = F.when(years == y, lit_ts) if expr is None else expr.when(years == y, lit_ts)
        return expr

    def earliest_cutoff(self, as_of: datetime) -> datetime:
        """The oldest cutoff of any library: activity at or before it never blocks."""
        return self.cutoff(as_of, max(self.year_values()))


@dataclass(frozen=True)
class ErasureDefaults:
    """Values that anonymisation resets columns to (the table's column defaults)."""

    standing: int = 1
    net_access_level: int = 1
    master_account: bool = False
    super_user: bool = False
    juvenile: bool = False
    claims_returned_count: int = 0
    credit_forward_balance: str = "0.00"
    last_xact_id: str = "none"

    def as_dict(self) -> dict[str, object]:
        return {
            "standing": self.standing,
            "net_access_level": self.net_access_level,
            "master_account": self.master_account,
            "super_user": self.super_user,
            "juvenile": self.juvenile,
            "claims_returned_count": self.claims_returned_count,
            "credit_forward_balance": self.credit_forward_balance,
            "last_xact_id": self.last_xact_id,
        }


def erasure_stamp(user_id_col: Column, as_of: datetime) -> Column:
    """``<id>-PURGED-<as_of>`` with the time in whole seconds, UTC, as ``+00``."""
    text = as_utc(as_of).strftime("%Y-%m-%d %H:%M:%S") + "+00"
    return F.concat(user_id_col.cast("string"), F.lit("-" + ERASURE_MARKER + "-" + text))
