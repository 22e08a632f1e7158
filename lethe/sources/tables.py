"""Reading the library tables and checking the columns that jobs rely on.

A database is a plain ``dict`` from table name to DataFrame.  Tables are read
as stored: no trimming, case folding or de-duplication.  Which columns a job needs
is not listed anywhere: Spark finds out as it analyses the job's plan, and
:func:`job` adds the table's name to what it reports.  So a table may lack any
column that the job at hand does not use.
"""

from __future__ import annotations

import functools
from typing import Callable, Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lethe.sources.snapshot import Tables, locate_tables, read_files

# Type families a used column may have.
ID = "id"          # any integral type
INT = "int"        # any integral type
BOOL = "bool"
TS = "timestamp"   # TIMESTAMP or TIMESTAMP_NTZ
DATE = "date"
STR = "string"
DEC = "decimal"    # decimal or integral

_FAMILIES = {
    ID: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    INT: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    BOOL: (T.BooleanType,),
    TS: (T.TimestampType, T.TimestampNTZType),
    DATE: (T.DateType,),
    STR: (T.StringType, T.VarcharType, T.CharType),
    DEC: (T.DecimalType, T.LongType, T.IntegerType),
}

# The stored tables, and the columns that some job reads from each.
TABLE_COLUMNS: dict[str, dict[str, str]] = {
    "org_unit": {"id": ID, "parent_ou": ID, "shortname": STR, "name": STR},
    "grp_tree": {"id": ID, "parent": ID},
    "ident_type": {"id": ID},
    "patron": {
        "id": ID, "profile": ID, "home_ou": ID, "card": ID, "mailing_address": ID,
        "billing_address": ID, "usrgroup": ID, "standing": INT, "ident_type": INT,
        "ident_type2": INT, "net_access_level": INT, "claims_returned_count": INT,
        "active": BOOL, "barred": BOOL, "deleted": BOOL, "juvenile": BOOL,
        "master_account": BOOL, "super_user": BOOL, "dob": DATE, "create_date": TS,
        "expire_date": TS, "credit_forward_balance": DEC, "usrname": STR, "passwd": STR,
        "email": STR, "ident_value": STR, "ident_value2": STR, "photo_url": STR,
        "prefix": STR, "first_given_name": STR, "second_given_name": STR,
        "family_name": STR, "suffix": STR, "alias": STR, "guardian": STR,
        "day_phone": STR, "evening_phone": STR, "other_phone": STR, "last_xact_id": STR,
        "pref_prefix": STR, "pref_first_given_name": STR, "pref_second_given_name": STR,
        "pref_family_name": STR, "pref_suffix": STR, "name_keywords": STR,
    },
    "patron_address": {"id": ID, "usr": ID, "replaces": ID, "post_code": STR},
    "asset_copy": {"id": ID, "status": INT, "creator": ID, "editor": ID},
    "circulation": {"id": ID, "usr": ID, "target_copy": ID, "circ_staff": ID,
                    "checkin_staff": ID, "xact_start": TS, "xact_finish": TS, "circ_lib": ID,
                    "checkin_time": TS},
    "hold_request": {"id": ID, "usr": ID, "request_time": TS, "requestor": ID,
                     "fulfillment_staff": ID, "canceled_by": ID},
    "billable_xact": {"id": ID, "usr": ID, "xact_start": TS, "xact_finish": TS},
    "user_bucket": {"id": ID, "owner": ID, "name": STR, "owning_lib": ID,
                    "description": STR},
    "user_bucket_item": {"id": ID, "bucket": ID, "target_user": ID},
    "bucket_review": {"id": ID, "bucket": ID, "target_user": ID, "decision": STR,
                      "decided_at": TS, "note": STR},
    "notification_output": {"id": ID, "usr": ID, "create_time": TS, "data": STR},
}

LIBRARY_TABLES = tuple(name for name in TABLE_COLUMNS if name != "notification_output")

# Tables each job reads.
ELIGIBILITY_TABLES = ("patron", "grp_tree", "org_unit", "asset_copy", "circulation",
                      "hold_request", "billable_xact")
STAGING_TABLES = ELIGIBILITY_TABLES + ("user_bucket", "user_bucket_item")
REVIEW_TABLES = STAGING_TABLES + ("bucket_review",)
ERASURE_TABLES = ("patron", "patron_address", "grp_tree", "org_unit", "ident_type",
                  "asset_copy", "circulation", "hold_request", "billable_xact",
                  "user_bucket", "user_bucket_item")


class SchemaError(ValueError):
    """A table a job needs is missing, or lacks a column, or holds it mistyped."""


def check_db(db: Mapping[str, DataFrame], names: Iterable[str]) -> None:
    """Fail with the table named that is absent, or the column that is mistyped."""
    for name in names:
        if name not in db:
            raise SchemaError(f"table {name}: not present")
        for field in db[name].schema.fields:
            family = TABLE_COLUMNS.get(name, {}).get(field.name)
            if family and not isinstance(field.dataType, _FAMILIES[family]):
                raise SchemaError(f"table {name}: column {field.name} has type {field.dataType.simpleString()}, "
                                  f"expected {family}")


def _missing_column(error: AnalysisException) -> str | None:
    """The column that an analysis error says a plan uses but does not have."""
    if "UNRESOLVED" not in (error.getCondition() or "") and "colName" not in (error.getMessageParameters() or {}):
        return None
    found = error.getMessageParameters()
    return (found.get("objectName") or found.get("colName") or "").split(".")[-1].strip("`") or None


def job(run: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a job over a folder of tables name the table of a column that it misses."""
    @functools.wraps(run)
    def named(spark: SparkSession, location: str, *args, **options) -> DataFrame:
        try:
            return run(spark, location, *args, **options)
        except AnalysisException as error:
            column = _missing_column(error)
            stored = locate_tables(spark, location).files
            short = [name for name, columns in TABLE_COLUMNS.items() if column in columns and name in stored
                     and column not in read_files(spark, stored[name]).columns]
            if not short:
                raise
            raise SchemaError(f"table {' or '.join(short)}: missing column {column}") from error

    return named


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def load_tables(spark: SparkSession, location: str, names: Iterable[str] = LIBRARY_TABLES,
                optional: Iterable[str] = (), snapshot: str | None = None) -> Tables:
    """The named tables of a folder (one Parquet file or folder each) or of a snapshot,
    and those of ``optional`` that it holds, with their used columns checked.

    Tables of ``snapshot`` take the place of those at ``location``.
    """
    db = locate_tables(spark, location)
    if snapshot:
        later = locate_tables(spark, snapshot)
        db.files.update(later.files)
        db.notes.update(later.notes)
    for name in names:
        if name not in db.files:
            raise SchemaError(f"table {name}: not present at {location}")
    for name in dict.fromkeys([*names, *optional]):
        if name in db.files:
            db[name] = read_files(spark, db.files[name])
    check_db(db, db)
    return db


def table_inventory(db: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: stored row count (repeats included) and column count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in db.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
