"""Purge buckets: staging eligible patrons, applying review decisions, reports.

A purge bucket is any ``user_bucket`` row whose name starts with the purge
prefix, whoever owns it.  Bucket headers are a small table (a few per
library), items are large.  Item-side work is either a semi-join against the
headers or an aggregate that combines map-side first, so a bucket holding a
third of all items does not become one hot task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lethe.functions.expressions import is_purge_bucket, purge_bucket_name
from lethe.functions.lookup import scalar_of
from lethe.policy import DEFAULT_AS_OF, DEFAULT_BUCKET_OWNER, PURGE_BUCKET_PREFIX

STAGED_KEYS = ("owning_lib", "bucket_name", "target_user")


def purge_buckets(user_bucket: DataFrame, prefix: str = PURGE_BUCKET_PREFIX) -> DataFrame:
    return user_bucket.filter(is_purge_bucket(F.col("name"), prefix))


def purge_bucket_items(user_bucket: DataFrame, items: DataFrame,
                       prefix: str = PURGE_BUCKET_PREFIX) -> DataFrame:
    """Item rows whose bucket is a purge bucket (repeats kept)."""
    pb = purge_buckets(user_bucket, prefix).select(F.col("id").alias("_pb"))
    return items.join(pb, items["bucket"] == pb["_pb"], "left_semi")


def rows_like(template: DataFrame, source: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Rows of ``source`` shaped like ``template``: named columns take the given
    values, the others are NULL, all cast to the template's types."""
    fields = {f.name: f.dataType for f in template.schema.fields}
    return source.select(*[
        (values[name] if name in values else F.lit(None)).cast(dtype).alias(name)
        for name, dtype in fields.items()])


def bucket_plan(eligible: DataFrame, user_bucket: DataFrame,
                owner: int = DEFAULT_BUCKET_OWNER, prefix: str = PURGE_BUCKET_PREFIX,
                items: DataFrame | None = None, reviews: DataFrame | None = None) -> DataFrame:
    """Per library with eligible patrons: its bucket name, and whether the bucket
    is reused, created, or the library is rejected for ambiguous buckets.

    Columns: owning_lib, name, id, owner, status, matches.  A new bucket's id
    follows the largest id in use, offset by its library id (one bucket per
    library), so ids are unique and reproducible without ranking libraries in
    one task.  Ids that only ``items`` or ``reviews`` still name count as in use:
    a new bucket must not take over what a deleted one left behind.
    """
    libs = (eligible.select(F.col("home_ou").cast("long").alias("owning_lib"), "shortname")
            .distinct()
            .select("owning_lib", purge_bucket_name(F.col("shortname"), prefix).alias("name")))
    existing = user_bucket.select(F.col("id").alias("_bid"), F.col("owning_lib").alias("_blib"),
                                  F.col("name").alias("_bname"), F.col("owner").alias("_bowner"))
    matched = libs.join(existing, (libs["owning_lib"] == existing["_blib"])
                        & (libs["name"] == existing["_bname"]), "left")
    per_lib = matched.groupBy("owning_lib", "name").agg(
        F.count("_bid").alias("matches"), F.min("_bid").alias("_bid"),
        F.min("_bowner").alias("_bowner"))
    used = user_bucket.select(F.col("id").cast("long").alias("id"))
    for table in (items, reviews):
        if table is not None:
            used = used.unionByName(table.select(F.col("bucket").cast("long").alias("id")))
    max_id = scalar_of(used.agg(F.coalesce(F.max("id"), F.lit(0))))
    new_id = F.lit(max_id).cast("long") + 1 + F.col("owning_lib")
    return per_lib.select(
        "owning_lib", "name",
        F.when(F.col("matches") == 0, new_id)
         .when(F.col("matches") == 1, F.col("_bid")).cast("long").alias("id"),
        F.when(F.col("matches") == 0, F.lit(owner))
         .when(F.col("matches") == 1, F.col("_bowner")).cast("long").alias("owner"),
        F.when(F.col("matches") == 0, F.lit("created"))
         .when(F.col("matches") == 1, F.lit("reused")).otherwise(F.lit("rejected")).alias("status"),
        F.col("matches").cast("long").alias("matches"),
    )


def create_buckets(eligible: DataFrame, user_bucket: DataFrame,
                   owner: int = DEFAULT_BUCKET_OWNER, prefix: str = PURGE_BUCKET_PREFIX,
                   items: DataFrame | None = None) -> DataFrame:
    """One purge bucket per library with eligible patrons, reusing an existing
    bucket of the same library and exact name; ambiguous libraries give no row."""
    plan = bucket_plan(eligible, user_bucket, owner, prefix, items)
    return plan.filter(F.col("status") != "rejected").select(
        "id", "owning_lib", "owner", "name", (F.col("status") == "created").alias("created"))


def rejected_libraries(eligible: DataFrame, user_bucket: DataFrame,
                       prefix: str = PURGE_BUCKET_PREFIX,
                       plan: DataFrame | None = None) -> DataFrame:
    """Libraries with eligible patrons and two or more buckets of their name."""
    plan = plan or bucket_plan(eligible, user_bucket, DEFAULT_BUCKET_OWNER, prefix)
    return plan.filter(F.col("status") == "rejected").select(
        F.col("owning_lib").alias("library_id"), F.col("name").alias("bucket_name"),
        F.col("matches").alias("matching_buckets"))


def new_bucket_items(eligible: DataFrame, plan: DataFrame, items: DataFrame) -> DataFrame:
    """Items to add: each eligible patron into its library's bucket, unless an
    item with that bucket id and patron already exists.

    Columns: bucket, owning_lib, bucket_name, target_user.
    """
    buckets = plan.filter(F.col("status") != "rejected").select(
        F.col("id").alias("bucket"), F.col("owning_lib").alias("_lib"), F.col("name").alias("bucket_name"))
    new = eligible.join(buckets, eligible["home_ou"] == buckets["_lib"], "inner").select(
        "bucket", F.col("_lib").alias("owning_lib"), "bucket_name",
        F.col("patron_id").alias("target_user"))
    have = items.select(F.col("bucket").alias("_ib"), F.col("target_user").alias("_iu"))
    return new.join(have, (new["bucket"] == have["_ib"]) & (new["target_user"] == have["_iu"]),
                    "left_anti")


def fill_buckets(eligible: DataFrame, user_bucket: DataFrame, items: DataFrame,
                 owner: int = DEFAULT_BUCKET_OWNER,
                 prefix: str = PURGE_BUCKET_PREFIX) -> DataFrame:
    plan = bucket_plan(eligible, user_bucket, owner, prefix, items)
    return new_bucket_items(eligible, plan, items).select(*STAGED_KEYS)


def existing_purge_pairs(user_bucket: DataFrame, items: DataFrame,
                         prefix: str = PURGE_BUCKET_PREFIX) -> DataFrame:
    """(owning_lib, bucket_name, target_user, bucket) of items in purge buckets."""
    pb = purge_buckets(user_bucket, prefix).select(
        F.col("id").alias("_pb"), F.col("owning_lib").alias("owning_lib"),
        F.col("name").alias("bucket_name"))
    return items.join(pb, items["bucket"] == pb["_pb"], "inner").select(
        "owning_lib", "bucket_name", "target_user", F.col("bucket"))


def staged_pairs(eligible: DataFrame, user_bucket: DataFrame, items: DataFrame,
                 owner: int = DEFAULT_BUCKET_OWNER,
                 prefix: str = PURGE_BUCKET_PREFIX, plan: DataFrame | None = None) -> DataFrame:
    """Purge-bucket membership after staging: existing pairs (repeats collapse)
    plus the new items, with ``newly_staged`` marking the new ones."""
    plan = plan or bucket_plan(eligible, user_bucket, owner, prefix, items)
    new = new_bucket_items(eligible, plan, items).select(
        *STAGED_KEYS, F.lit(True).alias("newly_staged"))
    old = existing_purge_pairs(user_bucket, items, prefix).select(
        *STAGED_KEYS, F.lit(False).alias("newly_staged"))
    return (old.unionByName(new).groupBy(*STAGED_KEYS)
            .agg(F.min("newly_staged").alias("newly_staged")))


def staged_tables(eligible: DataFrame, user_bucket: DataFrame, items: DataFrame,
                  owner: int = DEFAULT_BUCKET_OWNER, as_of: datetime = DEFAULT_AS_OF,
                  prefix: str = PURGE_BUCKET_PREFIX, bucket_type: str = "staff_client",
                  plan: DataFrame | None = None):
    """The bucket tables after staging: existing rows unchanged, new bucket
    headers and new items appended.

    New item ids follow the largest existing item id, offset by the patron id
    (each patron is staged at most once), so they are unique and reproducible
    without numbering rows in one task.  Returns (user_bucket, user_bucket_item).
    """
    plan = plan or bucket_plan(eligible, user_bucket, owner, prefix, items)
    created = plan.filter(F.col("status") == "created")
    new_headers = rows_like(user_bucket, created, {
        "id": F.col("id"), "owner": F.col("owner"), "name": F.col("name"),
        "btype": F.lit(bucket_type), "pub": F.lit(False), "owning_lib": F.col("owning_lib"),
        "create_time": F.lit(as_of)})
    new = new_bucket_items(eligible, plan, items)
    base = scalar_of(items.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")))
    low = scalar_of(new.agg(F.min("target_user")))
    numbered = new.withColumn("_max_id", F.lit(base).cast("long")).withColumn(
        "_low", F.lit(low).cast("long"))
    new_items = rows_like(items, numbered, {
        "id": F.col("_max_id") + 1 + F.col("target_user") - F.col("_low"),
        "bucket": F.col("bucket"), "target_user": F.col("target_user"),
        "create_time": F.lit(as_of)})
    return (user_bucket.unionByName(new_headers), items.unionByName(new_items))


def _decisions(user_bucket: DataFrame, reviews: DataFrame, prefix: str) -> DataFrame:
    """Review decisions on purge buckets, with the bucket's library and name."""
    pb = purge_buckets(user_bucket, prefix).select(
        F.col("id").alias("_rb"), F.col("owning_lib").alias("_rlib"), F.col("name").alias("_rname"))
    return reviews.join(pb, reviews["bucket"] == pb["_rb"], "inner")


def apply_review(user_bucket: DataFrame, items: DataFrame, reviews: DataFrame,
                 prefix: str = PURGE_BUCKET_PREFIX) -> DataFrame:
    """Purge-bucket pairs after the libraries' review: a removal wins over any
    addition; ``added`` marks pairs that exist only through an addition."""
    dec = _decisions(user_bucket, reviews, prefix)
    current = purge_bucket_items(user_bucket, items, prefix).select(
        "bucket", "target_user", F.lit(True).alias("_has_item"))
    adds = dec.filter(F.col("decision") == "add").select(
        "bucket", "target_user", F.lit(False).alias("_has_item"))
    removes = dec.filter(F.col("decision") == "remove").select(
        F.col("bucket").alias("_xb"), F.col("target_user").alias("_xu"))
    pairs = (current.unionByName(adds).groupBy("bucket", "target_user")
             .agg(F.max("_has_item").alias("_has_item")))
    kept = pairs.join(removes, (pairs["bucket"] == removes["_xb"])
                      & (pairs["target_user"] == removes["_xu"]), "left_anti")
    return kept.select("bucket", "target_user", (~F.col("_has_item")).alias("added"))


def reviewed_items_table(user_bucket: DataFrame, items: DataFrame, reviews: DataFrame,
                         prefix: str = PURGE_BUCKET_PREFIX, by_name: bool = False) -> DataFrame:
    """The item table after review: items of other buckets unchanged, every row
    of a removed pair gone, one new row per pair added by review.

    With ``by_name``, a decision acts on all purge buckets that have the library
    and name of its own.  A new row's id follows the largest item id, offset by
    the id of the earliest decision that added it, so ids are unique and
    reproducible.
    """
    pb = purge_buckets(user_bucket, prefix)
    group = F.min("id").over(Window.partitionBy("owning_lib", "name")) if by_name else F.col("id")
    groups = pb.select(F.col("id").alias("_pb"), group.alias("_group"))
    dec = reviews.join(groups, reviews["bucket"] == groups["_pb"], "inner")
    removes = dec.filter(F.col("decision") == "remove").select(
        F.col("_group").alias("_xg"), F.col("target_user").alias("_xu")).distinct()
    grouped = items.join(groups, items["bucket"] == groups["_pb"], "left")
    kept = grouped.join(removes, (F.col("_group") == F.col("_xg"))
                        & (F.col("target_user") == F.col("_xu")), "left_anti").select(items.columns)
    adds = (dec.filter(F.col("decision") == "add")
            .groupBy("_group", "target_user")
            .agg(F.min("bucket").alias("bucket"), F.min("id").alias("_rid"),
                 F.min("decided_at").alias("_at")))
    have = grouped.select(F.col("_group").alias("_xg"), F.col("target_user").alias("_xu"))
    settled = removes.unionByName(have.filter("_xg IS NOT NULL"))
    adds = adds.join(settled, (adds["_group"] == settled["_xg"])
                     & (adds["target_user"] == settled["_xu"]), "left_anti")
    base = scalar_of(items.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")))
    low = scalar_of(adds.agg(F.min("_rid")))
    numbered = adds.withColumn("_max_id", F.lit(base).cast("long")).withColumn(
        "_low", F.lit(low).cast("long"))
    added = rows_like(items, numbered, {
        "id": F.col("_max_id") + 1 + F.col("_rid") - F.col("_low"),
        "bucket": F.col("bucket"), "target_user": F.col("target_user"),
        "create_time": F.col("_at")})
    return kept.unionByName(added)


def reviewed_pairs(user_bucket: DataFrame, staged_items: DataFrame, reviewed_items: DataFrame,
                   prefix: str = PURGE_BUCKET_PREFIX) -> DataFrame:
    """Membership by library and bucket name in a reviewed item table;
    ``from_review`` marks pairs that the staged table lacks."""
    now = existing_purge_pairs(user_bucket, reviewed_items, prefix).select(
        *STAGED_KEYS, F.lit(True).alias("_now"), F.lit(False).alias("_staged"))
    before = existing_purge_pairs(user_bucket, staged_items, prefix).select(
        *STAGED_KEYS, F.lit(False).alias("_now"), F.lit(True).alias("_staged"))
    return (now.unionByName(before).groupBy(*STAGED_KEYS)
            .agg(F.max("_now").alias("_now"), F.max("_staged").alias("_staged"))
            .filter("_now").select(*STAGED_KEYS, (~F.col("_staged")).alias("from_review")))


def bucket_directory(user_bucket: DataFrame, org_unit: DataFrame,
                     prefix: str = PURGE_BUCKET_PREFIX) -> DataFrame:
    """Purge buckets with their library's name, ordered by library name."""
    pb = purge_buckets(user_bucket, prefix)
    ou = org_unit.select(F.col("id").alias("_ou"), F.col("name").alias("library_name"))
    return (pb.join(ou, pb["owning_lib"] == ou["_ou"], "inner")
            .select("library_name", F.col("id").cast("long").alias("bucket_id"))
            .orderBy("library_name"))


def bucket_members(user_bucket: DataFrame, items: DataFrame, bucket_id: int) -> DataFrame:
    """Members of one bucket by user id, repeated items kept."""
    header = user_bucket.filter(F.col("id") == bucket_id).select(
        F.col("id").alias("bucket_id"), F.col("name").alias("bucket_name"))
    rows = items.filter(F.col("bucket") == bucket_id).select(
        F.col("bucket").alias("_b"), F.col("target_user").cast("long").alias("user_id"))
    return (rows.join(header, rows["_b"] == header["bucket_id"], "inner")
            .select(F.col("bucket_id").cast("long").alias("bucket_id"), "bucket_name", "user_id")
            .orderBy("user_id"))


def staged_user_count(user_bucket: DataFrame, items: DataFrame,
                      prefix: str = PURGE_BUCKET_PREFIX) -> DataFrame:
    """Exact number of distinct users in all purge buckets; one row."""
    staged = purge_bucket_items(user_bucket, items, prefix)
    return staged.agg(F.count_distinct("target_user").cast("long").alias("total_users"))


def approx_staged_user_count(user_bucket: DataFrame, items: DataFrame,
                             prefix: str = PURGE_BUCKET_PREFIX,
                             relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct users in all purge buckets."""
    staged = purge_bucket_items(user_bucket, items, prefix)
    return staged.agg(F.approx_count_distinct("target_user", relative_error)
                      .cast("double").alias("approx_total_users"))


def bucket_sizes(user_bucket: DataFrame, items: DataFrame, org_unit: DataFrame,
                 prefix: str = PURGE_BUCKET_PREFIX) -> DataFrame:
    """Item rows and distinct users of every purge bucket, empty ones included."""
    pb = purge_buckets(user_bucket, prefix).select(
        F.col("id").alias("bucket_id"), "owning_lib")
    staged = purge_bucket_items(user_bucket, items, prefix)
    sizes = staged.groupBy(F.col("bucket").alias("_b")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("target_user").alias("_users"))
    ou = org_unit.select(F.col("id").alias("_ou"), F.col("name").alias("library_name"))
    return (pb.join(sizes, pb["bucket_id"] == sizes["_b"], "left")
            .join(ou, pb["owning_lib"] == ou["_ou"], "left")
            .select(F.col("bucket_id").cast("long").alias("bucket_id"),
                    F.col("owning_lib").cast("long").alias("owning_lib"), "library_name",
                    F.coalesce("_rows", F.lit(0)).cast("long").alias("item_rows"),
                    F.coalesce("_users", F.lit(0)).cast("long").alias("distinct_users")))


def bucket_item_anomalies(user_bucket: DataFrame, items: DataFrame,
                          patron: DataFrame) -> DataFrame:
    """Items pointing at a missing bucket or user, or repeating an earlier pair."""
    buckets = user_bucket.select(F.col("id").alias("_b"))
    users = patron.select(F.col("id").alias("_u"))
    unknown_bucket = items.join(buckets, items["bucket"] == buckets["_b"], "left_anti").select(
        F.col("id").alias("item_id"), F.lit("unknown_bucket").alias("anomaly"))
    unknown_user = items.join(users, items["target_user"] == users["_u"], "left_anti").select(
        F.col("id").alias("item_id"), F.lit("unknown_user").alias("anomaly"))
    first = items.groupBy(F.col("bucket").alias("_fb"), F.col("target_user").alias("_fu")).agg(
        F.min("id").alias("_first"))
    repeat = (items.join(first, (items["bucket"] == first["_fb"])
                         & (items["target_user"] == first["_fu"]), "inner")
              .filter(F.col("id") > F.col("_first"))
              .select(F.col("id").alias("item_id"), F.lit("repeat").alias("anomaly")))
    return (unknown_bucket.unionByName(unknown_user).unionByName(repeat)
            .select(F.col("item_id").cast("long").alias("item_id"), "anomaly"))


def review_exclusions_by_library(user_bucket: DataFrame, reviews: DataFrame,
                                 prefix: str = PURGE_BUCKET_PREFIX) -> DataFrame:
    """Per reviewed purge bucket: distinct users removed, and added without removal."""
    dec = _decisions(user_bucket, reviews, prefix)
    per_user = dec.groupBy(F.col("bucket"), F.col("_rlib"), F.col("target_user")).agg(
        F.max(F.col("decision") == "remove").alias("_rm"),
        F.max(F.col("decision") == "add").alias("_ad"))
    return per_user.groupBy(F.col("bucket").cast("long").alias("bucket_id"),
                            F.col("_rlib").cast("long").alias("owning_lib")).agg(
        F.count_if(F.col("_rm")).alias("removed_users"),
        F.count_if(F.col("_ad") & ~F.col("_rm")).alias("added_users"))


def staged_not_eligible(user_bucket: DataFrame, items: DataFrame, patron: DataFrame,
                        eligible: DataFrame, candidates: DataFrame,
                        prefix: str = PURGE_BUCKET_PREFIX) -> DataFrame:
    """Purge-bucket members who are not eligible now, with whether they are a
    known account and a current candidate."""
    members = purge_bucket_items(user_bucket, items, prefix).select(
        F.col("target_user").cast("long").alias("user_id")).distinct()
    ok = eligible.select(F.col("patron_id").alias("_e"))
    rest = members.join(ok, members["user_id"] == ok["_e"], "left_anti")
    known = patron.select(F.col("id").alias("_k"), F.lit(True).alias("_known"))
    cand = candidates.select(F.col("patron_id").alias("_c"), F.lit(True).alias("_cand"))
    return (rest.join(known, rest["user_id"] == known["_k"], "left")
            .join(cand, rest["user_id"] == cand["_c"], "left")
            .select("user_id", F.coalesce("_known", F.lit(False)).alias("known"),
                    F.coalesce("_cand", F.lit(False)).alias("candidate")))


def drop_buckets(user_bucket: DataFrame, items: DataFrame,
                 prefix: str = PURGE_BUCKET_PREFIX):
    """The bucket tables without purge buckets and their items.

    Items of unknown buckets stay.  Returns (user_bucket, user_bucket_item).
    """
    kept = user_bucket.filter(~is_purge_bucket(F.col("name"), prefix))
    pb = purge_buckets(user_bucket, prefix).select(F.col("id").alias("_pb"))
    kept_items = items.join(pb, items["bucket"] == pb["_pb"], "left_anti")
    return kept, kept_items


def teardown_report(user_bucket: DataFrame, items: DataFrame,
                    prefix: str = PURGE_BUCKET_PREFIX) -> DataFrame:
    """Per purge bucket, empty ones included, the item rows a teardown removes."""
    pb = purge_buckets(user_bucket, prefix).select(F.col("id").cast("long").alias("bucket_id"))
    counts = purge_bucket_items(user_bucket, items, prefix).groupBy(
        F.col("bucket").alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    return (pb.join(counts, pb["bucket_id"] == counts["_b"], "left")
            .select("bucket_id", F.coalesce("_n", F.lit(0)).cast("long").alias("items_removed")))


def purge_summary(before_patron: DataFrame, after_patron: DataFrame,
                  after_buckets: DataFrame, after_items: DataFrame,
                  prefix: str = PURGE_BUCKET_PREFIX) -> DataFrame:
    """Closing figures: accounts newly stamped as erased, users left in purge buckets."""
    b = before_patron.select(F.col("id").alias("_id"), F.col("usrname").alias("_old"))
    a = after_patron.select(F.col("id").alias("_aid"), F.col("usrname").alias("_new"))
    purged = b.join(a, b["_id"] == a["_aid"], "inner").select(
        (~F.col("_new").eqNullSafe(F.col("_old")) & F.col("_new").contains("-PURGED-")).alias("_p"),
        F.lit(None).cast("long").alias("_u"))
    staged = purge_bucket_items(after_buckets, after_items, prefix).select(
        F.lit(False).alias("_p"), F.col("target_user").cast("long").alias("_u"))
    return purged.unionByName(staged).agg(
        F.count_if(F.col("_p")).cast("long").alias("total_purged"),
        F.count_distinct("_u").cast("long").alias("remaining_in_buckets"))


def review_conflicts(user_bucket: DataFrame, reviews: DataFrame,
                     prefix: str = PURGE_BUCKET_PREFIX) -> DataFrame:
    """Pairs on purge buckets that the review both added and removed, with how
    many decisions of each kind; the removal wins, so staff may want to look
    again.  Columns: bucket_id, target_user, adds, removes."""
    dec = _decisions(user_bucket, reviews, prefix)
    per_pair = dec.groupBy(F.col("bucket").cast("long").alias("bucket_id"),
                           F.col("target_user").cast("long").alias("target_user")).agg(
        F.count_if(F.col("decision") == "add").cast("long").alias("adds"),
        F.count_if(F.col("decision") == "remove").cast("long").alias("removes"))
    return per_pair.filter((F.col("adds") > 0) & (F.col("removes") > 0))
