"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

from lethe.sources.tables import LIBRARY_TABLES


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0)
                                           for v in r))


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())


def duckdb_rows(sql: str, location: str, names=LIBRARY_TABLES) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        path = os.path.join(location, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return rows_of(con.execute(sql).fetchall())


PATRON_SCHEMA = (
    "id BIGINT, profile BIGINT, home_ou BIGINT, card BIGINT, mailing_address BIGINT, "
    "billing_address BIGINT, usrgroup BIGINT, standing INT, ident_type INT, ident_type2 INT, "
    "net_access_level INT, claims_returned_count INT, active BOOLEAN, barred BOOLEAN, "
    "deleted BOOLEAN, juvenile BOOLEAN, master_account BOOLEAN, super_user BOOLEAN, dob DATE, "
    "create_date TIMESTAMP, expire_date TIMESTAMP, credit_forward_balance DECIMAL(12,2), "
    "usrname STRING, passwd STRING, email STRING, ident_value STRING, ident_value2 STRING, "
    "photo_url STRING, prefix STRING, first_given_name STRING, second_given_name STRING, "
    "family_name STRING, suffix STRING, alias STRING, guardian STRING, day_phone STRING, "
    "evening_phone STRING, other_phone STRING, last_xact_id STRING, pref_prefix STRING, "
    "pref_first_given_name STRING, pref_second_given_name STRING, pref_family_name STRING, "
    "pref_suffix STRING, name_keywords STRING")

_PATRON_DEFAULTS = {
    "profile": 11, "home_ou": 4, "card": None, "mailing_address": None, "billing_address": None,
    "usrgroup": 7, "standing": 2, "ident_type": 3, "ident_type2": 4, "net_access_level": 2,
    "claims_returned_count": 1, "active": False, "barred": True, "deleted": True,
    "juvenile": True, "master_account": True, "super_user": True, "dob": dt.date(1980, 7, 4),
    "create_date": dt.datetime(2001, 5, 6, tzinfo=dt.timezone.utc),
    "expire_date": dt.datetime(2030, 5, 6, tzinfo=dt.timezone.utc),
    "credit_forward_balance": decimal.Decimal("3.25"), "usrname": "reader",
    "passwd": "secret", "email": "reader@example.org", "ident_value": "D123",
    "ident_value2": "E456", "photo_url": "p.png", "prefix": "Dr", "first_given_name": "Ada",
    "second_given_name": "B", "family_name": "Lovelace", "suffix": "III", "alias": "al",
    "guardian": "G", "day_phone": "555-0100", "evening_phone": "555-0101",
    "other_phone": "555-0102", "last_xact_id": "tx-9", "pref_prefix": "Ms",
    "pref_first_given_name": "A", "pref_second_given_name": "L", "pref_family_name": "K",
    "pref_suffix": "Jr", "name_keywords": "ada lovelace",
}

def patrons(spark, rows: list[dict]):
    """Patron rows made up for a test; unspecified columns take live-looking values."""
    names = [c.split(" ")[0] for c in _split_schema(PATRON_SCHEMA)]
    data = [tuple({**_PATRON_DEFAULTS, **row}.get(n) for n in names) for row in rows]
    return spark.createDataFrame(data, PATRON_SCHEMA)


def _split_schema(schema: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in schema:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur.strip())
            cur = ""
        else:
            cur += ch
    if cur.strip():
        parts.append(cur.strip())
    return parts


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def write_library(spark, folder: str) -> None:
    """A small consortium made up for the tests, with one person for every outcome of a round.

    101 can be erased; 102 too, but the library removes them; 103 and 104 share an
    address; someone's address replaces one of 107's; 109 read lately, but the
    library adds them; 110 is too recent until a year later; 111 belongs to a library
    without a bucket; 999 is in a bucket but no account.
    """
    day = ts(2026, 11, 5)
    tables = {
        "org_unit": ([(1, None, "CONS", "Consortium"), (4, 1, "BR1", "Branch One"), (5, 1, "BR2", "Another Branch")],
                     "id BIGINT, parent_ou BIGINT, shortname STRING, name STRING"),
        "grp_tree": ([(1, None), (2, 1), (11, 2)], "id BIGINT, parent BIGINT"),
        "ident_type": ([(2,), (3,)], "id BIGINT"),
        "patron_address": ([(1001, 101, "10001", None), (1002, 101, None, None), (1003, 103, "30003", None),
                            (1007, 107, "70007", None), (1008, 108, "80008", 1007)],
                           "id BIGINT, usr BIGINT, post_code STRING, replaces BIGINT"),
        "asset_copy": ([(1, 0, 101, 2, 4), (2, 0, 2, 2, 4)],
                       "id BIGINT, status INT, creator BIGINT, editor BIGINT, circ_lib BIGINT"),
        "circulation": ([
            (1, 101, 1, 4, 2, 109, ts(2015, 1, 1), ts(2015, 2, 1)), (1, 101, 1, 4, 2, 109, ts(2015, 1, 1), ts(2015, 2, 1)),
            (2, 109, 2, 4, 2, 2, ts(2026, 3, 1), ts(2026, 4, 1)), (3, 110, 2, 4, 101, None, ts(2022, 5, 1), ts(2022, 6, 1)),
            (4, None, 2, 4, 2, 2, ts(2014, 1, 1), ts(2014, 2, 1))],
            "id BIGINT, usr BIGINT, target_copy BIGINT, circ_lib BIGINT, circ_staff BIGINT, checkin_staff BIGINT, "
            "xact_start TIMESTAMP, xact_finish TIMESTAMP"),
        "hold_request": ([(1, 101, ts(2014, 1, 1), 101, 2, None), (2, 108, ts(2014, 3, 1), 101, None, None)],
                         "id BIGINT, usr BIGINT, request_time TIMESTAMP, requestor BIGINT, fulfillment_staff BIGINT, "
                         "canceled_by BIGINT"),
        "billable_xact": ([(1, 101, ts(2014, 1, 1), ts(2014, 2, 1)), (2, 108, ts(2014, 1, 1), None)],
                          "id BIGINT, usr BIGINT, xact_start TIMESTAMP, xact_finish TIMESTAMP"),
        "user_bucket": ([(10, 1, "Purge Eligible - BR1", 4, None), (11, 101, "My list", None, "ask first@x.test"),
                         (12, 1, "Purge eligible - BR1", 4, None)],
                        "id BIGINT, owner BIGINT, name STRING, owning_lib BIGINT, description STRING"),
        "user_bucket_item": ([(1, 10, 999), (2, 11, 101), (3, 10, 999), (4, 77, 108)],
                             "id BIGINT, bucket BIGINT, target_user BIGINT"),
        "bucket_review": ([(1, 10, 102, "remove", day, None), (2, 10, 109, "add", day, "see First@X.test."),
                           (3, 10, 109, "add", day, None)],
                          "id BIGINT, bucket BIGINT, target_user BIGINT, decision STRING, decided_at TIMESTAMP, note STRING"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    staff = [{"id": i, "deleted": False, "active": True, "profile": 1, "home_ou": 1} for i in (1, 2, 3)]
    people = patrons(spark, staff + [
        {"id": 101, "email": "first@x.test", "mailing_address": 1002, "billing_address": 1001, "usrname": "first"},
        {"id": 102}, {"id": 103, "mailing_address": 1003}, {"id": 104, "billing_address": 1003}, {"id": 107},
        {"id": 108, "deleted": False, "active": True}, {"id": 109, "dob": None, "email": None}, {"id": 110},
        {"id": 111, "home_ou": 5, "email": "last@x.test"}])
    people.coalesce(1).write.parquet(f"{folder}/patron.parquet")
