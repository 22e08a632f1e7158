"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lethe.policy import ERASURE_MARKER, PURGE_BUCKET_PREFIX


def is_purge_bucket(name: Column, prefix: str = PURGE_BUCKET_PREFIX) -> Column:
    """True when a bucket name starts with the purge prefix (case-sensitive).

    NULL names give false, so the expression can be negated safely.
    """
    return F.coalesce(name.startswith(prefix), F.lit(False))


def purge_bucket_name(shortname: Column, prefix: str = PURGE_BUCKET_PREFIX) -> Column:
    return F.concat(F.lit(prefix), shortname)


def free_of_marker(name: Column, marker: str = ERASURE_MARKER) -> Column:
    """A name that is present and does not contain the erasure marker.

    This is the SQL ``name NOT LIKE '%PURGED%'``: a NULL name fails the test.
    """
    return name.isNotNull() & ~name.contains(marker)


def quote_literal(text: Column) -> Column:
    """SQL string literal: quotes doubled; with a backslash, backslashes doubled
    and an ``E`` prefix."""
    doubled_quotes = F.replace(text, F.lit("'"), F.lit("''"))
    plain = F.concat(F.lit("'"), doubled_quotes, F.lit("'"))
    escaped = F.concat(
        F.lit("E'"),
        F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''")),
        F.lit("'"),
    )
    return F.when(text.contains("\\"), escaped).otherwise(plain)


def changed(new: Column, old: Column) -> Column:
    """True when a value differs from the original, NULLs compared as values."""
    return ~new.eqNullSafe(old)
