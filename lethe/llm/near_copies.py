"""Near copies of documents, found by min-max hashing of word shingles.

Under a random order of all shingles, two sets have the same first one as often as
their union is shared, and so have they the same last one.  Both are kept, so each
hash of a shingle serves twice.  Bands of four such values, from two orders, are
equal for half of all pairs that share 85 % of their union; of 24 bands, at least
one is, but for one pair in fifty million.  Documents with an equal band are
candidates, which their whole sets confirm or refute.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.components import connected_components
from lethe.llm import text as T
from lethe.llm.shingle_join import set_key, shingle_sets, sketch as parity_sketch
from lethe.llm.tables import sized
from lethe.session import checkpoint, new_work_dir

SHINGLE_WORDS = 5
SIMILARITY = 80  # per cent
BANDS = 24
ORDERS = 2       # random orders per band, each giving its first and its last shingle
BATCH_SHINGLES = 1 << 17
_U = np.uint64
_SEEDS = T.mix(np.arange(1, BANDS * ORDERS + 1, dtype=np.uint64) * _U(0x9E3779B97F4A7C15))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The first and last shingle of each set, none of them empty, under every order:
    one row per set, two columns per order."""
    shingles = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), 2 * len(_SEEDS)), np.uint64)
    order, shifted = np.empty_like(shingles), np.empty_like(shingles)
    for i, seed in enumerate(_SEEDS):
        np.bitwise_xor(shingles, seed, out=order)
        order *= _U(0xBF58476D1CE4E5B9)
        np.right_shift(order, _U(31), out=shifted)
        order ^= shifted
        order *= _U(0x94D049BB133111EB)
        out[:, 2 * i] = np.minimum.reduceat(order, starts)
        out[:, 2 * i + 1] = np.maximum.reduceat(order, starts)
    return out


def bands(signature: np.ndarray) -> np.ndarray:
    """One hash per band and set; equal bands of different places differ."""
    values = signature.reshape(len(signature), BANDS, -1)
    total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2]).copy()
    for i in range(values.shape[2]):
        total = T.mix(total * _U(0x9E3779B97F4A7C15) + values[:, :, i])
    return total


def _lists(values: np.ndarray, kind) -> pa.ListArray:
    places = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(places, values.ravel().view(kind))


def sketched_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document its set of shingles, a key of the whole set, bands and the low bits
    of its signature, and a parity sketch, written once.  Sets without shingles have null for all but n."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def table(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        full = np.array([len(s) > 0 for s in sets])
        some = [s for s in sets if len(s)]
        places = pa.array(np.where(full, np.cumsum(full) - 1, 0), mask=~full)
        if some:
            signature = signatures(some)
            ends = np.cumsum([0, *map(len, some)]).astype(np.int32)
            columns = [pa.array([set_key(s) for s in some]), _lists(bands(signature), np.int64),
                       _lists(signature.astype(np.uint16), np.int16),
                       _lists(np.stack([parity_sketch(s) for s in some]), np.int64),
                       pa.ListArray.from_arrays(ends, np.concatenate(some).view(np.int64))]
            columns = [c.take(places) for c in columns]
        else:
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int16()), pa.list_(pa.int64()), pa.list_(pa.int64())]
            columns = [pa.nulls(len(sets), kind) for kind in kinds]
        return pa.RecordBatch.from_arrays([ids, pa.array([len(s) for s in sets], pa.int64()), *columns],
                                          ["doc_id", "n", "set_key", "bands", "low", "parity", "shingles"])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, start, sets, held = batch.column("doc_id"), 0, [], 0
            for shingles in shingle_sets(batch.column("text"), shingle_words):
                sets.append(shingles)
                held += len(shingles)
                if held >= BATCH_SHINGLES:
                    yield table(ids.slice(start, len(sets)), sets)
                    start, sets, held = start + len(sets), [], 0
            if sets:
                yield table(ids.slice(start, len(sets)), sets)

    rows = docs.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {id_type}, n long, set_key long, bands array<long>, low array<short>, "
                "parity array<long>, shingles array<long>")
    target = new_work_dir(docs.sparkSession, "sketches")
    rows.write.parquet(target)
    return docs.sparkSession.read.schema(rows.schema).parquet(target)


def _confirmed(pairs: DataFrame, rows: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) of set keys whose whole sets are similar enough.

    Signatures estimate the similarity first: a pair is dropped if it lies about seven
    standard deviations below the one asked for.  Only sets still in question are shuffled.
    """
    def side(sets: DataFrame, key: str, value: str) -> DataFrame:
        return sets.select(F.col("set_key").alias(key), F.col("n").alias(f"_n{key}"), F.col(value).alias(f"_{key}"))

    def sets_of(pairs: DataFrame, value: str) -> DataFrame:
        ends = checkpoint(pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct())
        return (rows.select("set_key", "n", value).join(sized(ends), "set_key", "left_semi")
                .dropDuplicates(["set_key"]))

    share = similarity / 100
    values = 2 * len(_SEEDS)
    least = int(values * share - 7 * (values * share * (1 - share)) ** 0.5)
    low = checkpoint(sets_of(pairs, "low"))
    equal = F.aggregate(F.zip_with("_a", "_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
    likely = checkpoint(pairs.join(side(low, "a", "low"), "a").join(side(low, "b", "low"), "b")
                        .filter((100 * F.least("_na", "_nb") >= similarity * F.greatest("_na", "_nb")) & (equal >= least))
                        .select("a", "b"))
    whole = sets_of(likely, "shingles")
    common = F.size(F.array_intersect("_a", "_b"))
    return checkpoint(likely.join(side(whole, "a", "shingles"), "a").join(side(whole, "b", "shingles"), "b")
                      .withColumn("_common", common)
                      .filter(100 * F.col("_common") >= similarity * (F.col("_na") + F.col("_nb") - F.col("_common")))
                      .select("a", "b"))


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Each member of a band with the band's hub, as pairs (a, b).

    The hub is the member that meets the most others over all its bands: among many
    variants of one text, it is the one from which they differ least.
    """
    meetings = members.groupBy("set_key").agg(F.sum("_n").alias("_met")).withColumnRenamed("set_key", "_key")
    hubs = (members.join(meetings, F.col("set_key") == F.col("_key")).groupBy("band")
            .agg(F.max(F.struct("_met", "_key")).alias("_hub")).select("band", "_hub._key"))
    return _ordered(members.join(hubs, "band").filter("set_key <> _key"))


def _pairs_apart(members: DataFrame, links: DataFrame, rows: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) within a band that ``links`` do not connect and that may be similar.

    Sets differ in at least as many shingles as their parity sketches do in bits.
    Unlike pairs are told apart by that inside the join, so they never leave it.
    """
    groups = connected_components(links)
    named = (members.join(groups, F.col("set_key") == F.col("node"), "left")
             .select("band", "set_key", F.coalesce("component", "set_key").alias("component")))
    apart = named.groupBy("band").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).filter("_a <> _b")
    named = checkpoint(named.join(apart.select("band"), "band"))
    keys = checkpoint(named.select("set_key").distinct())
    sets = rows.select("set_key", "n", "parity").join(sized(keys), "set_key", "left_semi").dropDuplicates(["set_key"])
    one = checkpoint(named.join(sets, "set_key"))
    other = one.select(*[F.col(c).alias("_key" if c == "set_key" else f"_{c}") for c in one.columns])
    bits = sum(F.bit_count(F.get("parity", F.lit(i)).bitwiseXOR(F.get("_parity", F.lit(i)))) for i in range(16))
    possible = ((100 * F.least("n", "_n") >= similarity * F.greatest("n", "_n"))
                & ((100 + similarity) * bits <= (100 - similarity) * (F.col("n") + F.col("_n"))))
    return _ordered(one.join(other, (F.col("band") == F.col("_band")) & (F.col("component") < F.col("_component"))
                             & possible))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("set_key", "_key").alias("a"), F.greatest("set_key", "_key").alias("b")).distinct()


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents by links between near copies, and keep the first of each group.

    Words are runs of characters other than space, tab and line ends, with A-Z in
    lower case; a document's set holds its distinct runs of ``shingle_words`` words,
    or all its words if they are fewer.  Documents link when their sets share
    ``similarity`` per cent of their union, 80 or more.  A null or blank text links
    with nothing.  Rows keep their number, also where a doc_id is null or repeats.

    Columns: doc_id, n_shingles, component_id (the smallest doc_id that links lead
    to; null if none has one) and kept (whether that is the row's own doc_id).
    """
    rows = sketched_documents(docs, shingle_words)
    band = rows.filter("n > 0").select("set_key", F.explode("bands").alias("band")).distinct()
    shared = checkpoint(band.groupBy("band").agg(F.count("*").alias("_n")).filter("_n > 1"))
    members = checkpoint(band.join(sized(shared), "band"))
    compared = checkpoint(_hub_pairs(members))
    links = _confirmed(compared, rows, similarity)
    rest = _pairs_apart(members, links, rows, similarity).join(compared, ["a", "b"], "left_anti")
    links = links.unionByName(_confirmed(checkpoint(rest), rows, similarity))

    groups = connected_components(links)
    named = checkpoint(rows.select("doc_id", "n", "set_key").join(groups, F.col("set_key") == F.col("node"), "left")
                       .select("doc_id", "n", F.coalesce("component", "set_key").alias("_group")))
    first = (named.filter("_group IS NOT NULL").groupBy(F.col("_group").alias("_of"))
             .agg(F.min("doc_id").alias("_first")))
    component = F.when(F.col("_group").isNull(), F.col("doc_id")).otherwise(F.col("_first"))
    return (named.join(first, F.col("_group") == F.col("_of"), "left")
            .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
