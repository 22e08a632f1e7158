"""The erasure rules: which column of which table is deleted, reassigned,
renamed or scrubbed for an erased account, and how identity rows are rewritten.

Rules name tables by their qualified names in the consortium's schema.
``STORED_NAMES`` maps those to the names under which a snapshot stores them;
a run declares the stored tables it carries, and only rules on carried tables
are planned.  The six report tables are optional: declared but absent, their
rules are skipped.  Any other declared table must be readable.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

NOW = object()  # placeholder for the run's as_of time in scrub values


@dataclass(frozen=True)
class Rule:
    """One erasure statement.

    delete:   drop rows whose ``column`` is a subject.
    reassign: replace a subject in ``column`` by its stand-in.
    rename:   hand rows owned (``column``) by a subject to the stand-in and
              suffix their name so it stays unique for the new owner.
    scrub:    set each of ``sets`` on rows whose ``key`` is a subject.
    """

    table: str
    action: str
    column: str
    key: str | None = None
    sets: tuple[tuple[str, object], ...] = ()
    only_if_set: bool = False

    def columns(self) -> list[str]:
        """The column names this rule reports, one per affected column."""
        if self.action == "scrub":
            return [c for c, _ in self.sets]
        return [self.column]


def _d(table: str, column: str) -> Rule:
    return Rule(table, "delete", column)


def _r(table: str, column: str) -> Rule:
    return Rule(table, "reassign", column)


def _n(table: str) -> Rule:
    return Rule(table, "rename", "owner")


def _s(table: str, key: str, sets, only_if_set: bool = False) -> Rule:
    return Rule(table, "scrub", sets[0][0], key, tuple(sets), only_if_set)


# Every erasure statement of the consortium's schema, in the order the
# original procedure runs them: 50 reassignments, 24 deletes, 9 renames and
# 4 scrubs.
RULES: tuple[Rule, ...] = (
    _r("action_trigger.event", "context_user"),
    _r("acq.fund_allocation", "allocator"),
    _r("acq.lineitem", "creator"),
    _r("acq.lineitem", "editor"),
    _r("acq.lineitem", "selector"),
    _r("acq.lineitem_note", "creator"),
    _r("acq.lineitem_note", "editor"),
    _r("acq.invoice", "closed_by"),
    _d("acq.lineitem_usr_attr_definition", "usr"),
    _n("acq.picklist"),
    _r("acq.picklist", "creator"),
    _r("acq.picklist", "editor"),
    _r("acq.po_note", "creator"),
    _r("acq.po_note", "editor"),
    _r("acq.purchase_order", "owner"),
    _r("acq.purchase_order", "creator"),
    _r("acq.purchase_order", "editor"),
    _r("acq.claim_event", "creator"),
    _d("action.circulation", "usr"),
    _r("action.circulation", "circ_staff"),
    _r("action.circulation", "checkin_staff"),
    _r("action.hold_notification", "notify_staff"),
    _r("action.hold_request", "fulfillment_staff"),
    _r("action.hold_request", "requestor"),
    _r("action.hold_request", "canceled_by"),
    _d("action.hold_request", "usr"),
    _r("action.in_house_use", "staff"),
    _r("action.non_cat_in_house_use", "staff"),
    _d("action.non_cataloged_circulation", "patron"),
    _r("action.non_cataloged_circulation", "staff"),
    _d("action.survey_response", "usr"),
    _r("action.fieldset", "owner"),
    _d("action.usr_circ_history", "usr"),
    _s("action.curbside", "patron", [("notes", None)]),
    _d("actor.card", "usr"),
    _d("actor.stat_cat_entry_usr_map", "target_usr"),
    _d("actor.usr_privacy_waiver", "usr"),
    _d("actor.usr_message", "usr"),
    _s("actor.usr_address", "usr", [("replaces", None)], only_if_set=True),
    _d("actor.usr_address", "usr"),
    _d("actor.usr_org_unit_opt_in", "usr"),
    _r("actor.usr_org_unit_opt_in", "staff"),
    _d("actor.usr_setting", "usr"),
    _d("actor.usr_standing_penalty", "usr"),
    _s("actor.usr_message", "usr", [("title", "purged"), ("message", "purged"), ("read_date", NOW)]),
    _d("actor.usr_message", "usr"),
    _r("actor.usr_standing_penalty", "staff"),
    _r("actor.usr_message", "editor"),
    _r("asset.call_number", "creator"),
    _r("asset.call_number", "editor"),
    _r("asset.call_number_note", "creator"),
    _r("asset.copy", "creator"),
    _r("asset.copy", "editor"),
    _r("asset.copy_note", "creator"),
    _d("auditor.actor_usr_address_history", "id"),
    _d("auditor.actor_usr_history", "id"),
    _r("auditor.asset_call_number_history", "creator"),
    _r("auditor.asset_call_number_history", "editor"),
    _r("auditor.asset_copy_history", "creator"),
    _r("auditor.asset_copy_history", "editor"),
    _r("auditor.biblio_record_entry_history", "creator"),
    _r("auditor.biblio_record_entry_history", "editor"),
    _r("biblio.record_entry", "creator"),
    _r("biblio.record_entry", "editor"),
    _r("biblio.record_note", "creator"),
    _r("biblio.record_note", "editor"),
    _n("container.biblio_record_entry_bucket"),
    _n("container.call_number_bucket"),
    _n("container.copy_bucket"),
    _n("container.user_bucket"),
    _d("container.user_bucket_item", "target_user"),
    _d("money.billable_xact", "usr"),
    _d("money.collections_tracker", "usr"),
    _r("money.collections_tracker", "collector"),
    _d("permission.usr_grp_map", "usr"),
    _d("permission.usr_object_perm_map", "usr"),
    _d("permission.usr_perm_map", "usr"),
    _d("permission.usr_work_ou_map", "usr"),
    _n("reporter.output_folder"),
    _r("reporter.report", "owner"),
    _n("reporter.report_folder"),
    _r("reporter.schedule", "runner"),
    _r("reporter.template", "owner"),
    _n("reporter.template_folder"),
    _n("vandelay.queue"),
    _r("vandelay.session_tracker", "usr"),
    _s("actor.usr", "id", [("active", False), ("card", None),
                           ("mailing_address", None), ("billing_address", None)]),
)

# Report tables that a database may lack; their rules are then skipped.
OPTIONAL_TABLES = frozenset({
    "reporter.output_folder", "reporter.report", "reporter.report_folder",
    "reporter.schedule", "reporter.template", "reporter.template_folder",
})

# How the library snapshot stores the tables it carries.
STORED_NAMES: Mapping[str, str] = {
    "actor.usr": "patron",
    "actor.usr_address": "patron_address",
    "actor.org_unit": "org_unit",
    "permission.grp_tree": "grp_tree",
    "config.identification_type": "ident_type",
    "asset.copy": "asset_copy",
    "action.circulation": "circulation",
    "action.hold_request": "hold_request",
    "money.billable_xact": "billable_xact",
    "container.user_bucket": "user_bucket",
    "container.user_bucket_item": "user_bucket_item",
}

# The column each table's rows are deleted by when an account is erased is
# not always a user column: the address history is keyed by the user id in
# ``id``.  Pass ``{"auditor.actor_usr_address_history": "usr"}`` as
# ``delete_key_overrides`` to match it on its owner instead.


def stored_name(qualified: str, names: Mapping[str, str] = STORED_NAMES) -> str:
    return names.get(qualified, qualified.replace(".", "_"))


def qualified_name(stored: str) -> str:
    """The name with its schema of a ruled table, from its stored one."""
    return next(rule.table for rule in RULES if stored_name(rule.table) == stored)


def ruled_tables() -> list[str]:
    """The stored names of all tables that hold data on accounts."""
    return sorted({stored_name(rule.table) for rule in RULES})


class MissingTableError(ValueError):
    """A declared table that a rule needs cannot be read."""


def resolve_rules(available: Iterable[str], declared: Iterable[str] | None = None,
                  names: Mapping[str, str] = STORED_NAMES,
                  rules: Iterable[Rule] = RULES,
                  delete_key_overrides: Mapping[str, str] | None = None) -> list[Rule]:
    """The rules to plan, with tables renamed to their stored names.

    ``available`` are the stored tables that can be read; ``declared`` the
    stored tables the run says its database holds (default: the available
    ones).  Rules on undeclared tables are not planned.  A declared table that
    is not available is an error unless it is one of the optional report
    tables, whose rules are then skipped.
    """
    available = set(available)
    declared = set(available if declared is None else declared)
    overrides = dict(delete_key_overrides or {})
    out = []
    for rule in rules:
        stored = stored_name(rule.table, names)
        if stored not in declared:
            continue
        if stored not in available:
            if rule.table in OPTIONAL_TABLES:
                continue
            raise MissingTableError(f"table {stored}: declared but not readable")
        column = rule.column
        if rule.action == "delete" and rule.table in overrides:
            column = overrides[rule.table]
        out.append(Rule(stored, rule.action, column, rule.key, rule.sets, rule.only_if_set))
    return out


def rules_frame(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """One row per (table_name, action, column_name) of the planned rules."""
    rows, seen = [], set()
    for rule in rules:
        for column in rule.columns():
            key = (rule.table, rule.action, column)
            if key not in seen:
                seen.add(key)
                rows.append(key)
    return spark.createDataFrame(rows, "table_name string, action string, column_name string")


def rules_by_table(rules: Iterable[Rule]) -> dict[str, list[Rule]]:
    out: dict[str, list[Rule]] = {}
    for rule in rules:
        out.setdefault(rule.table, []).append(rule)
    return out


# How anonymisation rewrites the identity row (44 columns).
STAMPED = ("usrname", "first_given_name", "family_name")
CLEARED = (
    "card", "ident_value", "ident_type2", "ident_value2", "photo_url",
    "prefix", "second_given_name", "suffix", "alias", "guardian",
    "pref_prefix", "pref_first_given_name", "pref_second_given_name", "pref_family_name",
    "pref_suffix", "name_keywords",
    "email", "day_phone", "evening_phone", "other_phone", "mailing_address", "billing_address",
)
DEFAULTED = ("standing", "net_access_level", "master_account", "super_user", "juvenile",
             "claims_returned_count", "credit_forward_balance", "last_xact_id")
FIXED = (("active", False), ("barred", False), ("deleted", True), ("usrgroup", 0))
ROOTED = (("profile", "grp_tree"), ("home_ou", "org_unit"))
AT_RUN_TIME = ("create_date", "expire_date")
ANONYMIZED_COLUMNS = (STAMPED + CLEARED + DEFAULTED + tuple(c for c, _ in FIXED)
                      + tuple(c for c, _ in ROOTED) + AT_RUN_TIME
                      + ("ident_type", "dob", "passwd"))
