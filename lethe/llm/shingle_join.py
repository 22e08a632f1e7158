"""Near duplicates: an exact Jaccard join of documents' word shingles.

All possible shingles have one common order.  A set that shares S per cent of a
union can miss at most 100 - S per cent of its own shingles, so the first shingle
that two similar sets share stands in the leading segment of both: a little more
than 100 - S per cent of each.  The shingles of that segment are the keys of an
index; documents that share a key are compared exactly.

Any order gives the same links.  Shingles that very many sets hold come last in it,
so that a passage common to many unlike documents seldom brings them together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.components import connected_components
from lethe.llm import text as T
from lethe.llm.tables import keyed_rows, sized
from lethe.llm.tokens import slices
from lethe.session import checkpoint

SHINGLE_WORDS = 5
SIMILARITY = 80  # per cent
HUBS = 6  # members of a key that all others are compared with
LARGE_SET = 800  # shingles; from here on, the short sketch tells little and a wide one is made too
WIDE_SKETCH = 8192
COMMON_SETS = 100        # a shingle that more sets lead with is common
COMMON_LIMIT = 200_000   # common shingles that are told apart, the commonest first
_U = np.uint64


def shingle_sets(column: pa.Array, size: int):
    """The distinct shingle hashes of each text, sorted; a text with fewer words
    than a shingle is one shingle, an empty one has none."""
    for chunk in T.chunks(column):
        words = T.words(chunk)
        hashes = T.range_hash(T.prefix_hash(T.LOWER[chunk.data]), words.starts, words.ends)
        windows = T.window_hash(hashes, size)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if b - a >= size:
                yield np.unique(windows[a:b - size + 1])
            else:
                yield T.window_hash(hashes[a:b], b - a) if b > a else hashes[:0]


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a whole set; equal sets, and in practice only those, share it."""
    total = np.array([T.mix(shingles + _U(7)).sum(dtype=np.uint64) + _U(len(shingles))])
    return int(T.mix(total).view(np.int64)[0])


def _leading(size: int, similarity: int) -> int:
    """How many shingles the leading segment of a set has."""
    return size - (similarity * size + 99) // 100 + 1


def _short(shingles: np.ndarray) -> np.ndarray:
    """The low halves of shingle hashes, by which common shingles are known."""
    return shingles.astype(np.uint32).view(np.int32)


def segment_keys(shingles: np.ndarray, similarity: int, common: np.ndarray | None = None) -> np.ndarray:
    """Index keys of a set: its leading segment.  Any two sets with at least
    ``similarity`` per cent of their union in common share one.

    ``common`` holds the sorted low halves of the shingles that come last.
    """
    if common is not None and len(common):
        short = _short(shingles)
        last = common[np.minimum(np.searchsorted(common, short), len(common) - 1)] == short
        shingles = np.concatenate([shingles[~last], shingles[last]])
    return shingles[:_leading(len(shingles), similarity)]


def _per_text(docs: DataFrame, size: int, fields: str, make) -> DataFrame:
    """Run ``make(doc_ids, sets)`` on batches of texts; it returns Arrow columns."""
    names = [f.split()[0] for f in fields.split(", ")]

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                columns = make(part.column("doc_id"), shingle_sets(part.column("text"), size))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select("doc_id", "text").mapInArrow(run, fields)


def _set_rows(doc_ids, sets):
    sizes, keys = [], []
    for s in sets:
        sizes.append(len(s))
        keys.append(set_key(s) if len(s) else None)
    return [doc_ids, pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())]


def _index_rows(similarity: int, common: np.ndarray):
    def make(_, sets):
        keys, owners, counts = [np.zeros(0, np.uint64)], [], []
        for s in sets:
            if len(s):
                keys.append(segment_keys(s, similarity, common))
                owners.append(set_key(s))
                counts.append(len(keys[-1]))
        return [pa.array(np.concatenate(keys).view(np.int64)),
                pa.array(np.repeat(np.array(owners, np.int64), counts))]
    return make


def _common_shingles(docs: DataFrame, shingle_words: int, similarity: int) -> np.ndarray:
    """Sorted low halves of the shingles that more than :data:`COMMON_SETS` sets lead with.

    Segments are taken half as long again, as they reach further once common
    shingles have left them.
    """
    def make(_, sets):
        first = [_short(s[:_leading(len(s), similarity) * 3 // 2]) for s in sets if len(s)]
        return [pa.array(np.concatenate([np.zeros(0, np.int32), *first]))]

    counts = _per_text(docs, shingle_words, "short int", make).groupBy("short").count()
    found = counts.filter(F.col("count") > COMMON_SETS).orderBy(F.desc("count"), "short").limit(COMMON_LIMIT)
    return np.sort(found.select("short").toArrow().column("short").to_numpy())


def sketch(shingles: np.ndarray, buckets: int = 1024) -> np.ndarray:
    """For each hash bucket, whether it holds an odd number of shingles.

    A shingle that only one of two sets has changes one bit, so the sets differ in
    at least as many shingles as their sketches do in bits.
    """
    odd = np.bincount((shingles & _U(buckets - 1)).astype(np.int64), minlength=buckets).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    """An Arrow column of lists of longs."""
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    flat = np.concatenate([np.zeros(0, np.int64), *(x.view(np.int64) for x in arrays)])
    return pa.ListArray.from_arrays(ends, pa.array(flat))


def _sketches(_, sets):
    sets = [s for s in sets if len(s)]
    wide = [sketch(s, WIDE_SKETCH) if len(s) >= LARGE_SET else np.zeros(0, np.int64) for s in sets]
    return [pa.array([set_key(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
            _lists([sketch(s) for s in sets]), _lists(wide)]


def _whole_sets(_, sets):
    sets = [s for s in sets if len(s)]
    return [pa.array([set_key(s) for s in sets], pa.int64()), _lists(sets)]


def _may_be_similar(n, m, x, y, similarity: int):
    """Whether sizes ``n`` and ``m`` and sketches ``x`` and ``y`` allow the similarity."""
    bits = sum(F.bit_count(F.get(x, F.lit(i)).bitwiseXOR(F.get(y, F.lit(i)))) for i in range(16))
    return ((100 * F.least(n, m) >= similarity * F.greatest(n, m))
            & ((100 + similarity) * bits <= (100 - similarity) * (n + m)))


def _similar(pairs: DataFrame, sets: DataFrame, whole, similarity: int) -> DataFrame:
    """The pairs (a, b) of set keys whose sets are similar enough, compared in full.

    Large sets are first compared by their wide sketches.  Whole sets take more room
    than the texts, so they are never stored: ``whole`` makes those of given keys anew,
    and only for pairs that are left.
    """
    pairs = checkpoint(pairs)
    wide = sets.filter(F.size("wide") > 0).dropDuplicates(["set_key"])
    large = (pairs.join(wide.select(F.col("set_key").alias("a"), F.col("n").alias("_n"), F.col("wide").alias("_x")), "a")
             .join(wide.select(F.col("set_key").alias("b"), F.col("n").alias("_m"), F.col("wide").alias("_y")), "b"))
    bits = F.aggregate(F.zip_with("_x", "_y", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda a, x: a + x)
    unlike = large.filter((100 + similarity) * bits > (100 - similarity) * (F.col("_n") + F.col("_m"))).select("a", "b")
    pairs = checkpoint(pairs.join(sized(checkpoint(unlike)), ["a", "b"], "left_anti"))
    left = whole(pairs.select(F.col("a").alias("set_key"))).select(F.col("set_key").alias("a"), F.col("shingles").alias("_x"))
    right = (whole(pairs.select(F.col("b").alias("set_key"))).select(F.col("set_key").alias("b"), F.col("shingles").alias("_y"))
             .join(sized(pairs), "b"))
    common = F.size(F.array_intersect("_x", "_y"))
    return (right.join(left, "a")
            .withColumn("_common", common)
            .filter(100 * F.col("_common") >= similarity * (F.size("_x") + F.size("_y") - F.col("_common")))
            .select("a", "b"))


_MEMBER = ("set_key", "component", "n", "sketch")


def _apart(members: DataFrame, links: DataFrame, light: DataFrame) -> DataFrame:
    """Members of the keys whose members ``links`` leave in several components."""
    groups = checkpoint(connected_components(links))
    named = (members.join(groups, F.col("set_key") == F.col("node"), "left")
             .select("key", "set_key", F.coalesce("component", "set_key").alias("component")))
    split = named.groupBy("key").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).filter("_a <> _b")
    return checkpoint(named.join(split.select("key"), "key").join(light, "set_key").select("key", *_MEMBER))


def _pairs(members: DataFrame, other: DataFrame, possible) -> DataFrame:
    """Pairs (a, b) of set keys under one key, in different components, that may be similar."""
    return (members.join(other, "key").filter((F.col("component") != F.col("_component")) & possible)
            .select(F.col("set_key").alias("a"), F.col("_set_key").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    similarity: int = SIMILARITY) -> DataFrame:
    """Group documents by links between similar ones.

    Words are runs of characters other than space, tab and line ends, with A-Z in
    lower case; a document's set holds its distinct runs of ``shingle_words``
    words.  Two documents link when their sets share ``similarity`` per cent of
    their union.  Returns per row doc_id, n_shingles and component_id, the
    smallest doc_id that links lead to.  A null or blank text has no shingles and
    links with nothing; a shorter text is one shingle.  Rows with equal sets are
    linked, also where a doc_id repeats.

    Equal sets are one member of the search however many documents have them.
    Within a key, all members are first compared with one of them, then with a few more;
    members that this leaves in different components are compared with each other.
    """
    keyed = keyed_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    groups = group_rows(keyed.select(F.col("_row").alias("doc_id"), "text"), shingle_words, similarity)
    rows = checkpoint(keyed.select("_row", F.col("doc_id").alias("_id")).join(
        groups.withColumnRenamed("doc_id", "_row"), "_row"))
    smallest = rows.groupBy("component_id").agg(F.min("_id").alias("_first")).withColumnRenamed("component_id", "_of")
    return (rows.join(smallest, F.col("component_id") == F.col("_of"))
            .select(F.col("_id").alias("doc_id"), "n_shingles", F.col("_first").alias("component_id")))


def group_rows(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """What :func:`near_duplicates` returns, for rows whose doc_id is never null and never repeats."""
    rows = checkpoint(_per_text(docs, shingle_words, "doc_id long, n_shingles long, set_key long", _set_rows))
    # Of documents with equal sets, only the first takes part in the search.
    first = rows.groupBy("set_key").agg(F.min("doc_id").alias("_first"))
    copies = checkpoint(rows.join(first, "set_key").filter("doc_id <> _first").select("doc_id").distinct())
    different = docs.join(sized(copies), "doc_id", "left_anti")
    common = _common_shingles(different, shingle_words, similarity)
    index = _per_text(different, shingle_words, "key long, set_key long", _index_rows(similarity, common))
    shared = checkpoint(index.groupBy("key").agg(F.min("set_key").alias("hub"), F.max("set_key").alias("top"),
                                                 F.count("*").alias("n")).filter("hub <> top"))
    larger = checkpoint(shared.filter("n > 2").select("key", "hub"))
    members = checkpoint(index.join(sized(larger), "key").select("key", "hub", "set_key").distinct())
    # A key of two members is done with once these are compared.
    stars = checkpoint(shared.filter("n = 2").select("hub", F.col("top").alias("set_key"))
                       .unionByName(members.filter("hub <> set_key").select("hub", "set_key")).distinct())

    searched = checkpoint(stars.select(F.explode(F.array("hub", "set_key")).alias("set_key")).distinct())
    holders = checkpoint(rows.join(sized(searched), "set_key").groupBy("set_key").agg(F.min("doc_id").alias("doc_id")))

    def of(held: DataFrame, fields: str, make) -> DataFrame:
        return _per_text(docs.join(sized(held.select("doc_id")), "doc_id", "left_semi"), shingle_words, fields, make)

    def whole(keys: DataFrame) -> DataFrame:
        held = checkpoint(holders.join(keys.distinct(), "set_key"))
        return of(held, "set_key long, shingles array<long>", _whole_sets)

    sets = checkpoint(of(holders, "set_key long, n long, sketch array<long>, wide array<long>", _sketches))
    light = checkpoint(sets.select("set_key", "n", "sketch").dropDuplicates(["set_key"]))
    hubs = light.select(F.col("set_key").alias("hub"), F.col("n").alias("_n"), F.col("sketch").alias("_sketch"))
    possible = _may_be_similar(F.col("n"), F.col("_n"), F.col("sketch"), F.col("_sketch"), similarity)
    stars = (stars.join(light, "set_key").join(hubs, "hub").filter(possible)
             .select(F.col("hub").alias("a"), F.col("set_key").alias("b")))
    links = checkpoint(_similar(stars, sets, whole, similarity))
    # Members still apart are compared with a few members that differ from key to key: two
    # near copies share many keys, and so meet many of their group this way.
    open_ = _apart(members, links, light)
    turn = F.xxhash64("key", "set_key")
    hubs = open_.groupBy("key", F.pmod(turn, F.lit(HUBS))).agg(F.min_by(F.struct(*_MEMBER), turn).alias("_hub"))
    hubs = hubs.select("key", *(F.col(f"_hub.{c}").alias(f"_{c}") for c in _MEMBER))
    links = checkpoint(links.unionByName(_similar(_pairs(open_, hubs, possible), sets, whole, similarity)))
    # The few that this leaves apart are compared with each other.
    open_ = _apart(members, links, light)
    other = open_.select("key", *(F.col(c).alias(f"_{c}") for c in _MEMBER))
    rest = _pairs(open_, other, possible & (F.col("component") < F.col("_component")))
    links = links.unionByName(_similar(rest, sets, whole, similarity))

    groups = connected_components(links)
    rows = (rows.join(groups, F.col("set_key") == F.col("node"), "left")
            .withColumn("_group", F.coalesce("component", "set_key")))
    smallest = (rows.filter(F.col("_group").isNotNull()).groupBy("_group").agg(F.min("doc_id").alias("_first"))
                .withColumnRenamed("_group", "_of"))
    return (rows.join(smallest, F.col("_group") == F.col("_of"), "left")
            .select("doc_id", "n_shingles", F.coalesce("_first", "doc_id").alias("component_id")))
