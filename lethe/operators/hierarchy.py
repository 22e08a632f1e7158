"""Parent-pointer forests: libraries (``parent_ou``) and permission groups (``parent``).

Both lookups use pointer jumping: every round each open node replaces its
pointer with its pointer's pointer, so chains of any depth resolve in about
log2(depth) rounds of one self-join each, and the number of rounds is bounded
by log2 of the node count.  Each round is checkpointed to keep the plan flat.
Orphans (a parent id not in the table) and cycles have no root.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.session import checkpoint

HIERARCHIES = (("grp_tree", "parent"), ("org_unit", "parent_ou"))


def _edges(nodes: DataFrame, id_col: str, parent_col: str, label: str = "") -> DataFrame:
    return nodes.select(F.lit(label).alias("hierarchy"), F.col(id_col).cast("long").alias("id"),
                        F.col(parent_col).cast("long").alias("parent"))


def _forests(forests) -> DataFrame:
    """One edge table for several forests, keyed by (hierarchy, id)."""
    out = None
    for label, (nodes, id_col, parent_col) in forests.items():
        part = _edges(nodes, id_col, parent_col, label)
        out = part if out is None else out.unionByName(part)
    return out


def _round_limit(n: int) -> int:
    """Rounds after which every chain is resolved: a pointer covers 2^r links
    after r rounds, and no chain without a cycle has n links or more."""
    return max(1, math.ceil(math.log2(max(n, 2)))) + 1


def roots_of_forests(forests) -> DataFrame:
    """(hierarchy, id, root_id) for every node of several forests at once.

    ``forests`` maps a label to ``(nodes, id column, parent column)``.  All
    forests share the rounds, so resolving two costs no more jobs than one.
    """
    edges = checkpoint(_forests(forests))
    n = edges.count()
    known = edges.select(F.col("hierarchy").alias("_kh"), F.col("id").alias("_k"))
    state = edges.join(known, (edges["hierarchy"] == known["_kh"])
                       & (edges["parent"] == known["_k"]), "left").select(
        "hierarchy", "id",
        F.when(F.col("parent").isNull(), F.lit("root"))
         .when(F.col("_k").isNull(), F.lit("dead")).otherwise(F.lit("open")).alias("st"),
        F.when(F.col("parent").isNull(), F.col("id")).otherwise(F.col("parent")).alias("ptr"))
    state = checkpoint(state)
    for _ in range(_round_limit(n)):
        if state.filter(F.col("st") == "open").limit(1).count() == 0:
            break
        nxt = state.select(F.col("hierarchy").alias("_nh"), F.col("id").alias("_nid"),
                           F.col("st").alias("_nst"), F.col("ptr").alias("_nptr"))
        j = state.join(nxt, (state["hierarchy"] == nxt["_nh"]) & (state["ptr"] == nxt["_nid"]), "left")
        is_open = F.col("st") == "open"
        state = checkpoint(j.select(
            "hierarchy", "id",
            F.when(is_open, F.col("_nst")).otherwise(F.col("st")).alias("st"),
            F.when(is_open, F.col("_nptr")).otherwise(F.col("ptr")).alias("ptr")))
    return state.select("hierarchy", "id",
                        F.when(F.col("st") == "root", F.col("ptr")).cast("long").alias("root_id"))


def hierarchy_roots(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent") -> DataFrame:
    """(id, root_id) for every node; a root maps to itself, and a node whose
    chain reaches a missing parent or a cycle gets NULL."""
    return roots_of_forests({"": (nodes, id_col, parent_col)}).select("id", "root_id")


def ancestors_of_forests(forests) -> DataFrame:
    """(hierarchy, id, ancestor_id, distance) for every node of several
    forests and each node on its chain.

    The node itself has distance 0.  Rounds double the covered distance: the
    pairs found so far (distance below 2^k) are extended by each node's exact
    2^k-th ancestor.  A round that adds no pair ends the walk, which also
    settles cycles, where each node is kept at its smallest distance.
    """
    edges = checkpoint(_forests(forests))
    known = edges.select(F.col("hierarchy").alias("_kh"), F.col("id").alias("_k"))
    jump = checkpoint(edges.join(known, (edges["hierarchy"] == known["_kh"])
                                 & (edges["parent"] == known["_k"]), "left_semi")
                      .select("hierarchy", "id", F.col("parent").alias("jump")))
    pairs = checkpoint(edges.select("hierarchy", "id", F.col("id").alias("ancestor_id"),
                                    F.lit(0).cast("int").alias("distance")))
    step = 1
    for _ in range(_round_limit(edges.count()) + 1):
        j = jump.select(F.col("hierarchy").alias("_jh"), F.col("id").alias("_via"),
                        F.col("jump").alias("_to"))
        grown = (pairs.join(j, (pairs["hierarchy"] == j["_jh"]) & (pairs["ancestor_id"] == j["_via"]),
                            "inner")
                 .groupBy("hierarchy", "id", F.col("_to").alias("ancestor_id"))
                 .agg(F.min(F.col("distance") + F.lit(step)).cast("int").alias("distance")))
        seen = pairs.select(F.col("hierarchy").alias("_sh"), F.col("id").alias("_sid"),
                            F.col("ancestor_id").alias("_sanc"))
        new = grown.join(seen, (grown["hierarchy"] == seen["_sh"]) & (grown["id"] == seen["_sid"])
                         & (grown["ancestor_id"] == seen["_sanc"]), "left_anti")
        new = checkpoint(new)
        if new.limit(1).count() == 0:
            break
        pairs = checkpoint(pairs.unionByName(new))
        jj = jump.select(F.col("hierarchy").alias("_jh2"), F.col("id").alias("_via2"),
                         F.col("jump").alias("_to2"))
        jump = checkpoint(jump.join(jj, (jump["hierarchy"] == jj["_jh2"])
                                    & (jump["jump"] == jj["_via2"]), "inner")
                          .select("hierarchy", "id", F.col("_to2").alias("jump")))
        step *= 2
    return pairs


def unit_ancestors(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent") -> DataFrame:
    """(id, ancestor_id, distance) for every node and each node on its chain."""
    return ancestors_of_forests({"": (nodes, id_col, parent_col)}).select(
        "id", "ancestor_id", "distance")


def _library_forests(grp_tree: DataFrame, org_unit: DataFrame) -> dict:
    return {"grp_tree": (grp_tree, "id", "parent"), "org_unit": (org_unit, "id", "parent_ou")}


def hierarchy_roots_all(grp_tree: DataFrame, org_unit: DataFrame) -> DataFrame:
    """Roots of both forests, labelled by hierarchy."""
    return roots_of_forests(_library_forests(grp_tree, org_unit))


def library_roots(grp_tree: DataFrame, org_unit: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(id, root_id) of the permission groups and of the libraries, resolved together."""
    both = hierarchy_roots_all(grp_tree, org_unit)
    return (both.filter(F.col("hierarchy") == "grp_tree").select("id", "root_id"),
            both.filter(F.col("hierarchy") == "org_unit").select("id", "root_id"))


def unit_ancestors_all(grp_tree: DataFrame, org_unit: DataFrame) -> DataFrame:
    return ancestors_of_forests(_library_forests(grp_tree, org_unit))
