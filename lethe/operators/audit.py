"""Checks before and after an erasure: trial counts, leftovers, residual data."""

from __future__ import annotations

from typing import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.lookup import as_subject_set
from lethe.plans.rules import CLEARED, Rule
from lethe.policy import ERASURE_MARKER


def _match_flags(df: DataFrame, columns: Iterable[str], subj) -> DataFrame:
    """Add one boolean ``_hit_<col>`` per column: the value is a subject id."""
    out = df
    for column in dict.fromkeys(columns):
        ids = subj.ids(f"_m_{column}")
        out = (out.join(ids, out[column] == ids[f"_m_{column}"], "left")
               .withColumn(f"_hit_{column}", F.col(f"_m_{column}").isNotNull())
               .drop(f"_m_{column}"))
    return out


def dry_run(db: Mapping[str, DataFrame], subjects, rules: Iterable[Rule],
            patron_table: str = "patron") -> DataFrame:
    """Per rule, how many input rows an erasure of ``subjects`` would change,
    each rule judged alone on the input; nothing is written.

    Each table is scanned once: every matched column becomes a flag through a
    lookup join, and one aggregate counts all of the table's rules.
    Columns: table_name, action, column_name, rows_affected.
    """
    subj = as_subject_set(subjects)
    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        by_table.setdefault(rule.table, []).append(rule)
    parts = []
    for table, table_rules in by_table.items():
        matched = [r.key if r.action == "scrub" else r.column for r in table_rules]
        if table == patron_table:
            matched.append("id")
        flagged = _match_flags(db[table].select(*dict.fromkeys(
            matched + [c for r in table_rules if r.only_if_set for c in r.columns()])),
            matched, subj)
        entries = []
        for rule in table_rules:
            if rule.action == "scrub":
                hit = F.col(f"_hit_{rule.key}")
                for column in rule.columns():
                    cond = hit & F.col(column).isNotNull() if rule.only_if_set else hit
                    entries.append((rule.action, column, cond))
            else:
                entries.append((rule.action, rule.column, F.col(f"_hit_{rule.column}")))
        if table == patron_table:
            entries.append(("anonymize", "id", F.col("_hit_id")))
        unique = list(dict.fromkeys((a, c) for a, c, _ in entries))
        conds = {(a, c): cond for a, c, cond in entries}
        counts = flagged.agg(*[F.count_if(conds[k]).alias(f"_n{i}") for i, k in enumerate(unique)])
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(a).alias("action"),
                                  F.lit(c).alias("column_name"),
                                  F.col(f"_n{i}").cast("long").alias("rows_affected"))
                         for i, (a, c) in enumerate(unique)])
        parts.append(counts.select(F.inline(rows)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def residual_personal_data(patron: DataFrame, columns: Iterable[str] = CLEARED) -> DataFrame:
    """Fields that anonymisation should have cleared but that erased accounts
    still hold.  An erased account's username starts with its own id and the
    marker, so a marker typed into a live username does not count."""
    columns = list(columns)
    erased = patron.filter(F.col("usrname").startswith(
        F.concat(F.col("id").cast("string"), F.lit(f"-{ERASURE_MARKER}-"))))
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).isNotNull().alias("_set")) for c in columns])
    return (erased.select(F.col("id").cast("long").alias("patron_id"), F.inline(cells))
            .filter(F.col("_set")).select("patron_id", "column_name"))


def subject_reference_audit(db: Mapping[str, DataFrame], erased, rules: Iterable[Rule]) -> DataFrame:
    """Ruled user columns of a new snapshot that still name an erased account.

    Scrub rules are left out: their columns hold no user ids (an address's
    ``replaces`` holds an address id), and the identity row keeps its own id.
    Columns: table_name, column_name, rows; only counts above zero.
    """
    subj = as_subject_set(erased)
    by_table: dict[str, list[str]] = {}
    for rule in rules:
        if rule.action != "scrub":
            by_table.setdefault(rule.table, [])
            if rule.column not in by_table[rule.table]:
                by_table[rule.table].append(rule.column)
    parts = []
    for table, columns in by_table.items():
        flagged = _match_flags(db[table].select(*columns), columns, subj)
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.col(f"_n{i}").cast("long").alias("rows"))
                         for i, c in enumerate(columns)])
        counts = flagged.agg(*[F.count_if(F.col(f"_hit_{c}")).alias(f"_n{i}")
                               for i, c in enumerate(columns)])
        parts.append(counts.select(F.inline(rows)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.filter(F.col("rows") > 0)


def _compared(df: DataFrame, side: int, rules: list[Rule], subj, identity: bool) -> DataFrame:
    """(row_id, side, mark, deletes, changes): a hash of each row, nulls included, and
    whether it names a subject in a column whose rule deletes or changes it."""
    columns = {a: [r.column for r in rules if r.action in actions] for a, actions in
               (("deletes", ("delete",)), ("changes", ("reassign", "rename")))}
    if identity:
        columns["changes"].append(df.columns[0])
    mark = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns]).cast("decimal(38,0)")
    rows = df.select(F.col(df.columns[0]).cast("long").alias("row_id"), F.lit(side).alias("side"), mark.alias("mark"),
                     *dict.fromkeys(columns["deletes"] + columns["changes"]))
    if side > 0:  # only the rows before say what an erasure was to do with them
        rows = _match_flags(rows, columns["deletes"] + columns["changes"], subj)
    hit = lambda names: F.greatest(F.lit(False), F.lit(False), *[F.col(f"_hit_{c}") for c in names if side > 0])
    return rows.select("row_id", "side", "mark", hit(columns["deletes"]).alias("deletes"),
                       hit(columns["changes"]).alias("changes"))


def round_change_log(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], erased,
                     rules: Iterable[Rule], patron_table: str = "patron") -> DataFrame:
    """Every row id whose rows differ between two snapshots, and whether the erasure of
    ``erased`` explains it.

    Rows of both snapshots are summed per id with opposite signs, so unchanged ones,
    repeated rows included, cancel out in one aggregate without a join.  Columns:
    table_name, row_id (the first column), change (deleted, added or changed), explained.
    """
    subj, out = as_subject_set(erased), None
    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        by_table.setdefault(rule.table, []).append(rule)
    for table, table_rules in by_table.items():
        sides = [_compared(df[table], side, table_rules, subj, table == patron_table)
                 for df, side in ((before, 1), (after, -1))]
        rows = sides[0].unionByName(sides[1]).groupBy("row_id").agg(
            F.count_if(F.col("side") > 0).alias("_old"), F.count_if(F.col("side") < 0).alias("_new"),
            F.sum(F.col("mark") * F.col("side").cast("decimal(1,0)")).alias("_rest"),
            F.max("deletes").alias("_deletes"), F.max("changes").alias("_changes"))
        change = F.when(F.col("_new") == 0, "deleted").when(F.col("_old") == 0, "added").otherwise("changed")
        part = rows.filter("_old <> _new OR _rest <> 0").select(
            F.lit(table).alias("table_name"), "row_id", change.alias("change"),
            F.when(F.col("_new") == 0, F.col("_deletes")).when(F.col("_old") == 0, F.lit(False))
            .otherwise(F.col("_changes")).alias("explained"))
        out = part if out is None else out.unionByName(part)
    return out
