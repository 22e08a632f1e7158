"""Erasing a batch of accounts across tables.

The original procedure erases one account per call, statement by statement.
Here one batch of subjects ``(src_usr, dest_usr)`` is applied to each table in
a single plan: deletes first, then reassignments, renames and scrubs.  No
table deletes and reassigns on the same column, and a stand-in is never itself
a subject, so the batch gives the same rows as the calls in any order.

The subjects are materialised once (:class:`~lethe.functions.lookup.SubjectSet`)
and joined as a broadcast lookup when their size allows, so the hot staff or
institution ids that dominate reassigned columns never form a shuffle key.

Erasure writes a new snapshot; the input snapshot still holds the personal
data until its owner retires it.
"""

from __future__ import annotations

from datetime import datetime
from typing import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lethe.functions.expressions import changed
from lethe.functions.lookup import as_subject_set, scalar_of, small_side
from lethe.operators.hierarchy import library_roots
from lethe.plans.rules import (
    AT_RUN_TIME,
    CLEARED,
    DEFAULTED,
    FIXED,
    NOW,
    STAMPED,
    Rule,
)
from lethe.policy import DEFAULT_AS_OF, DEFAULT_STAND_IN, ErasureDefaults, erasure_stamp
from lethe.session import checkpoint

CHANGED = "__changed"


class SubjectConflictError(ValueError):
    """The batch names a subject with two stand-ins, or a stand-in that is a subject."""


def _types(df: DataFrame) -> dict:
    return {f.name: f.dataType for f in df.schema.fields}


def _flagged(df: DataFrame, track: bool) -> DataFrame:
    if track and CHANGED not in df.columns:
        return df.withColumn(CHANGED, F.lit(False))
    return df


def clean_requests(requests: DataFrame, patron: DataFrame,
                   default_stand_in: int = DEFAULT_STAND_IN) -> DataFrame:
    """Distinct (src_usr, dest_usr) requests: a NULL stand-in becomes the
    default; unknown accounts and accounts without a profile are dropped."""
    req = requests.select(F.col("src_usr").cast("long").alias("src_usr"),
                          F.coalesce(F.col("dest_usr").cast("long"),
                                     F.lit(default_stand_in).cast("long")).alias("dest_usr"))
    known = patron.filter(F.col("profile").isNotNull()).select(F.col("id").alias("_k"))
    return req.join(known, req["src_usr"] == known["_k"], "left_semi").distinct()


def _conflicts_of(req: DataFrame) -> DataFrame:
    several = (req.groupBy("src_usr").agg(F.count(F.lit(1)).alias("_n"))
               .filter(F.col("_n") > 1)
               .select(F.col("src_usr").alias("user_id"), F.lit("several_stand_ins").alias("reason")))
    dests = req.select(F.col("dest_usr").alias("user_id")).distinct()
    srcs = req.select(F.col("src_usr").alias("_s"))
    selfish = (dests.join(srcs, dests["user_id"] == srcs["_s"], "left_semi")
               .select("user_id", F.lit("stand_in_is_subject").alias("reason")))
    return several.unionByName(selfish)


def subject_conflicts(requests: DataFrame, patron: DataFrame,
                      default_stand_in: int = DEFAULT_STAND_IN) -> DataFrame:
    """Requests that make a batch unsafe: (user_id, reason)."""
    return _conflicts_of(clean_requests(requests, patron, default_stand_in))


def resolve_subjects(requests: DataFrame, patron: DataFrame,
                     default_stand_in: int = DEFAULT_STAND_IN) -> DataFrame:
    """One row per subject with its stand-in; refuses the whole batch when a
    subject has two stand-ins or a stand-in is itself a subject.

    The cleaned requests are checkpointed first, so the check and every later
    use read the same rows without recomputing the requests.
    """
    req = checkpoint(clean_requests(requests, patron, default_stand_in))
    conflicts = _conflicts_of(req)
    total = conflicts.count()
    if total:
        listed = ", ".join(f"{r['user_id']} ({r['reason']})" for r in conflicts.limit(5).collect())
        raise SubjectConflictError(f"erase batch refused for {total} conflicts, among them {listed}; "
                                   "subject_conflicts lists all")
    return req


def delete_owned_rows(df: DataFrame, column: str, subjects) -> DataFrame:
    """Rows whose ``column`` is not a subject; NULL keys survive."""
    subj = as_subject_set(subjects)
    ids = subj.ids("_del")
    return df.join(ids, df[column] == ids["_del"], "left_anti")


def reassign_references(df: DataFrame, columns: Iterable[str], subjects,
                        track: bool = False) -> DataFrame:
    """In each column on its own, a subject becomes its stand-in."""
    subj = as_subject_set(subjects)
    out = _flagged(df, track)
    types = _types(df)
    for i, column in enumerate(columns):
        src, dest = f"_rs{i}", f"_rd{i}"
        pairs = subj.pairs(src, dest)
        out = out.join(pairs, out[column] == pairs[src], "left")
        new = F.coalesce(F.col(dest).cast(types[column]), F.col(column))
        if track:
            out = out.withColumn(CHANGED, F.col(CHANGED) | changed(new, F.col(column)))
        out = out.withColumn(column, new).drop(src, dest)
    return out


def transfer_with_rename(df: DataFrame, subjects, owner: str = "owner", name: str = "name",
                         unique_extra: Iterable[str] = (), order_by: str = "id",
                         track: bool = False) -> DataFrame:
    """Hand subjects' named rows to the stand-in, keeping (owner, name) unique.

    The new name is ``name || ' (' || src || ')'`` and k spaces, k the first
    free pad: pads already held by the stand-in for that base, and pads given
    to earlier rows (by ``order_by``) of the same base, are taken.  With the
    taken pads sorted as p_0 < p_1 < ..., the n-th free pad is
    ``n - 1 + #{i : p_i - i <= n - 1}``, computed with a join instead of a
    retry loop.  A NULL name stays NULL.
    """
    subj = as_subject_set(subjects)
    extra = list(unique_extra)
    cols = [c for c in df.columns if c != CHANGED]
    types = _types(df)
    base_df = _flagged(df, track)
    staying = base_df.join(subj.ids("_sx"), base_df[owner] == F.col("_sx"), "left_anti")

    keys = ["_dest", *extra, "_base"]
    pairs = subj.pairs("_src", "_dest")
    moving = (base_df.join(pairs, base_df[owner] == pairs["_src"], "inner")
              .withColumn("_base", F.concat(F.col(name), F.lit(" ("),
                                            F.col("_src").cast("string"), F.lit(")"))))
    # Rows without a name need no number; their own ids keep them out of one partition.
    unnamed = F.when(F.col("_base").isNull(), F.col(order_by))
    moving = moving.withColumn(
        "_n", F.when(F.col("_base").isNotNull(),
                     F.row_number().over(Window.partitionBy(*keys, unnamed).orderBy(order_by))))

    dests = subj.dests("_td")
    held = (df.join(dests, df[owner] == dests["_td"], "inner")
            .filter(F.col(name).isNotNull())
            .select(F.col("_td").alias("_dest"), *extra,
                    F.rtrim(F.col(name)).alias("_base"),
                    (F.length(F.col(name)) - F.length(F.rtrim(F.col(name)))).alias("_pad"))
            .distinct())
    held = held.withColumn(
        "_free_below",
        F.col("_pad") - F.row_number().over(Window.partitionBy(*keys).orderBy("_pad")) + 1)

    wanted = moving.filter(F.col("_n").isNotNull()).select(*keys, "_n").distinct()
    h = held.select(*[F.col(k).alias(f"_h{k}") for k in keys], "_free_below")
    cond = F.lit(True)
    for k in keys:
        cond = cond & (wanted[k] == h[f"_h{k}"])
    pads = (wanted.join(h, cond, "left")
            .groupBy(*keys, "_n")
            .agg(F.count_if(F.col("_free_below") <= F.col("_n") - 1).alias("_taken_before"))
            .select(*[F.col(k).alias(f"_p{k}") for k in keys], F.col("_n").alias("_pn"),
                    (F.col("_n") - 1 + F.col("_taken_before")).cast("int").alias("_newpad")))
    pcond = moving["_n"] == pads["_pn"]
    for k in keys:
        pcond = pcond & (moving[k] == pads[f"_p{k}"])
    moved = moving.join(pads, pcond, "left")
    new_name = F.concat(F.col("_base"), F.expr("repeat(' ', coalesce(_newpad, 0))"))
    values = {owner: F.col("_dest").cast(types[owner]), name: new_name.cast(types[name])}
    if track:
        values[CHANGED] = F.lit(True)
    out_cols = cols + ([CHANGED] if track else [])
    moved = moved.select(*[values.get(c, F.col(c)).alias(c) for c in out_cols])
    return staying.select(*out_cols).unionByName(moved)


def _scrub_value(value, as_of: datetime):
    return F.lit(as_of) if value is NOW else F.lit(value)


def scrub_fields(df: DataFrame, key: str, sets, subjects, as_of: datetime = DEFAULT_AS_OF,
                 track: bool = False) -> DataFrame:
    """On rows whose ``key`` is a subject, overwrite each column of ``sets``."""
    subj = as_subject_set(subjects)
    ids = subj.ids("_sc")
    types = _types(df)
    out = _flagged(df, track).join(ids, F.col(key) == ids["_sc"], "left")
    hit = F.col("_sc").isNotNull()
    for column, value in sets:
        new = F.when(hit, _scrub_value(value, as_of).cast(types[column])).otherwise(F.col(column))
        if track:
            out = out.withColumn(CHANGED, F.col(CHANGED) | changed(new, F.col(column)))
        out = out.withColumn(column, new)
    return out.drop("_sc")


# What deactivating an account sets on its identity row.
DEACTIVATION = (("active", False), ("card", None), ("mailing_address", None),
                ("billing_address", None))


def deactivate_users(patron: DataFrame, subjects, track: bool = False) -> DataFrame:
    """Subjects become inactive, with card and both addresses cleared."""
    return scrub_fields(patron, "id", DEACTIVATION, subjects, track=track)


def erase_table(df: DataFrame, rules: Iterable[Rule], subjects,
                as_of: datetime = DEFAULT_AS_OF, track: bool = False) -> DataFrame:
    """Apply one table's rules: deletes, then reassignments, renames, scrubs.

    A row deleted by any rule of the table is gone whatever the others say.
    With ``track`` the result carries a boolean ``__changed`` column.
    """
    subj = as_subject_set(subjects)
    rules = list(rules)
    out = _flagged(df, track)
    for rule in rules:
        if rule.action == "delete":
            out = delete_owned_rows(out, rule.column, subj)
    reassigned = [r.column for r in rules if r.action == "reassign"]
    if reassigned:
        out = reassign_references(out, reassigned, subj, track)
    for rule in rules:
        if rule.action == "rename":
            out = transfer_with_rename(out, subj, owner=rule.column, track=track)
    for rule in rules:
        if rule.action == "scrub":
            out = scrub_fields(out, rule.key, rule.sets, subj, as_of, track)
    return out


def anonymized_rows(patron: DataFrame, subjects, grp_roots: DataFrame, ou_roots: DataFrame,
                    ident_type: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                    defaults: ErasureDefaults = ErasureDefaults(),
                    track: bool = False) -> DataFrame:
    """The identity rows of the subjects, rewritten: names stamped, group and
    library moved to their roots, birth date cut to 1 January, personal fields
    cleared, flags and defaults reset, a fresh random password.

    ``grp_roots`` and ``ou_roots`` are (id, root_id) as
    :func:`~lethe.operators.hierarchy.library_roots` gives them.
    """
    subj = as_subject_set(subjects)
    types = _types(patron)
    rows = patron.join(subj.ids("_s"), patron["id"] == F.col("_s"), "left_semi")
    g = small_side(grp_roots.select(F.col("id").alias("_g"), F.col("root_id").alias("_groot")))
    o = small_side(ou_roots.select(F.col("id").alias("_o"), F.col("root_id").alias("_oroot")))
    lowest = scalar_of(ident_type.agg(F.min("id")))
    j = (rows.join(g, rows["profile"] == g["_g"], "left")
         .join(o, rows["home_ou"] == o["_o"], "left"))
    values = {c: erasure_stamp(F.col("id"), as_of) for c in STAMPED}
    values.update({c: F.lit(None) for c in CLEARED})
    values.update({c: F.lit(v) for c, v in defaults.as_dict().items() if c in DEFAULTED})
    values.update({c: F.lit(v) for c, v in FIXED})
    values.update({c: F.lit(as_of) for c in AT_RUN_TIME})
    values["profile"] = F.col("_groot")
    values["home_ou"] = F.col("_oroot")
    values["ident_type"] = F.lit(lowest)
    values["dob"] = F.trunc(F.col("dob"), "year")
    values["passwd"] = F.expr("uuid()")
    out = [values.get(c, F.col(c)).cast(types[c]).alias(c) for c in patron.columns]
    if track:
        flag = F.lit(False)
        for c in patron.columns:
            if c in values and c != "passwd":
                flag = flag | changed(values[c].cast(types[c]), F.col(c))
        out.append(flag.alias(CHANGED))
    return j.select(*out)


def anonymize_patron_table(patron: DataFrame, subjects, grp_roots: DataFrame,
                           ou_roots: DataFrame, ident_type: DataFrame,
                           as_of: datetime = DEFAULT_AS_OF,
                           defaults: ErasureDefaults = ErasureDefaults(),
                           track: bool = False) -> DataFrame:
    """The whole identity table with the subjects' rows anonymised; the row
    is never removed."""
    subj = as_subject_set(subjects)
    staying = _flagged(patron, track).join(subj.ids("_s"), F.col("id") == F.col("_s"), "left_anti")
    return staying.unionByName(
        anonymized_rows(patron, subj, grp_roots, ou_roots, ident_type, as_of, defaults, track))


def purge_user_data(db: Mapping[str, DataFrame], subjects, rules: Iterable[Rule],
                    as_of: datetime = DEFAULT_AS_OF, track: bool = False) -> dict[str, DataFrame]:
    """Every rule of the carried tables applied to a batch of subjects; the
    identity rows are deactivated but not anonymised.  Returns the new tables."""
    subj = as_subject_set(subjects)
    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        by_table.setdefault(rule.table, []).append(rule)
    return {table: erase_table(db[table], table_rules, subj, as_of, track)
            for table, table_rules in by_table.items()}


def delete_users(db: Mapping[str, DataFrame], subjects, rules: Iterable[Rule],
                 as_of: datetime = DEFAULT_AS_OF,
                 defaults: ErasureDefaults = ErasureDefaults(),
                 track: bool = False, patron_table: str = "patron",
                 grp_roots: DataFrame | None = None,
                 ou_roots: DataFrame | None = None) -> dict[str, DataFrame]:
    """Full erasure of resolved subjects: their data purged across the tables,
    then their identity rows anonymised."""
    subj = as_subject_set(subjects)
    rules = list(rules)
    out = purge_user_data(db, subj, [r for r in rules if r.table != patron_table], as_of, track)
    if grp_roots is None or ou_roots is None:
        grp_roots, ou_roots = library_roots(db["grp_tree"], db["org_unit"])
    out[patron_table] = anonymize_patron_table(db[patron_table], subj, grp_roots, ou_roots,
                                               db["ident_type"], as_of, defaults, track)
    return out


def change_stats(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows after, rows deleted, and surviving rows that changed.

    ``after`` tables must carry the ``__changed`` flag (``track=True``).  Rows
    are unique or repeated as exact copies, so a flagged row is exactly an
    output row not found identically in the input.
    """
    parts = []
    for name, out in after.items():
        rows_in = before[name].select(F.lit(1).alias("_in"), F.lit(0).alias("_out"),
                                      F.lit(False).alias("_chg"))
        rows_out = out.select(F.lit(0).alias("_in"), F.lit(1).alias("_out"),
                              F.col(CHANGED).alias("_chg"))
        parts.append(rows_in.unionByName(rows_out).agg(
            F.sum("_in").alias("_n_in"), F.sum("_out").alias("_n_out"),
            F.count_if(F.col("_chg")).alias("_n_chg")).select(
            F.lit(name).alias("table_name"),
            F.coalesce(F.col("_n_out"), F.lit(0)).cast("long").alias("row_count"),
            F.coalesce(F.col("_n_in") - F.col("_n_out"), F.lit(0)).cast("long").alias("deleted_rows"),
            F.col("_n_chg").cast("long").alias("changed_rows")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def without_flag(df: DataFrame) -> DataFrame:
    return df.drop(CHANGED) if CHANGED in df.columns else df
