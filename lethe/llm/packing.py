"""Packing token pieces into sequences of fixed capacity with linear grouping.

Large pieces are sorted by length into groups of equal cardinality and rounded
up to the longest of their group, which leaves few sizes.  Configurations (sets
of sizes that fit one sequence) are chosen for those sizes, actual pieces take
the places of their group, and small pieces fill what is left by best fit.

Plans are made from counts per length, of which there are at most ``capacity``,
whatever the number of documents; ranks within a length turn them into places.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lethe.llm.tables import running_total
from lethe.llm.tokens import encoder, slices, texts
from lethe.session import checkpoint

CAPACITY = 2048
GROUPS = 400
SMALL = 8  # pieces up to capacity / SMALL are small


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY,
                 end_id: int = 0) -> DataFrame:
    """Each document's ids and one end id, cut into pieces of at most ``capacity``.

    Returns doc_id, piece (from 0), start, length and the CRC-32 of the piece's
    ids as little-endian unsigned 32-bit integers.  A null text is empty.
    """

    def cut(batches):
        encode = encoder(vocabulary).encode
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc, ids in zip(part.column("doc_id").to_pylist(), encode(texts(part))):
                    ids += end
                    rows += [(doc, i // (4 * capacity), i // 4, len(x := ids[i:i + 4 * capacity]) // 4,
                              zlib.crc32(x)) for i in range(0, len(ids), 4 * capacity)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), t) for c, t in
                     zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def size_groups(counts: dict[int, int], groups: int = GROUPS) -> dict[int, int]:
    """The length that each large length is rounded up to, in groups of about
    equal cardinality; pieces of one length stay together."""
    step, seen, top, out = max(1, -(-sum(counts.values()) // groups)), 0, 0, {}
    for length in sorted(counts, reverse=True):
        if not top or seen >= step:
            top, seen = length, 0
        out[length] = top
        seen += counts[length]
    return out


def configurations(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """How many sequences to fill with which sizes, using up ``counts``.

    Each configuration starts with the largest size left and adds the set of
    sizes that fills most of the rest; it is repeated as long as pieces last.
    """
    left = {size: n for size, n in counts.items() if n}
    plan, table = [], None
    while left:
        if table is None:
            sizes = np.array(sorted(left))
            fill, last = np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64)
            for room in range(int(sizes[0]), capacity + 1):
                fits = sizes[:np.searchsorted(sizes, room, "right")]
                sums = fits + fill[room - fits]
                best = int(sums.argmax())
                fill[room], last[room] = sums[best], fits[best]
            table = last
        first = max(left)
        chosen, room, free = [first], capacity - first, dict(left)
        free[first] -= 1
        while table[room] and free[int(table[room])]:
            size = int(table[room])
            chosen.append(size)
            free[size] -= 1
            room -= size
        for size in sorted((s for s in free if free[s] and s <= room), reverse=True):
            while free[size] and size <= room:  # a chosen size had run out
                chosen.append(size)
                free[size] -= 1
                room -= size
        times = min(left[s] // chosen.count(s) for s in set(chosen))
        plan.append((times, tuple(chosen)))
        for size in chosen:
            left[size] -= times
        if any(not left[s] for s in set(chosen)):
            left, table = {s: n for s, n in left.items() if n}, None
    return plan


def best_fit(small: dict[int, int], gaps: dict[int, int], capacity: int) -> list[tuple]:
    """Places for small pieces, longest first, each in the tightest gap that holds it.

    Returns (length, first rank of its pieces, how many, gap, first rank among
    the sequences that had this gap); new sequences have gap ``capacity + 1``.
    """
    free: dict[int, list] = {g: [(g, 0, n)] for g, n in gaps.items() if n}
    plan, opened = [], 0
    for length in sorted(small, reverse=True):
        rank, n = 0, small[length]
        while rank < n:
            room = min((g for g in free if g >= length), default=None)
            if room is None:
                new = -(-(n - rank) // (capacity // length))
                free[capacity] = [(capacity + 1, opened, new)]
                opened += new
                continue
            gap, first, size = free[room].pop()
            if not free[room]:
                del free[room]
            used = min(size, n - rank)
            plan.append((length, rank, used, gap, first))
            rank += used
            if room > length:
                free.setdefault(room - length, []).append((gap, first, used))
            if size > used:
                free.setdefault(room, []).append((gap, first + used, size - used))
    return plan


def _place(df: DataFrame, key: str, plan: list[tuple], keep: list[str]) -> DataFrame:
    """Look up rows by ``key`` and ``_rank`` in plan rows (key, first rank, count,
    group, first number); adds ``_group`` and ``_number``."""
    rows = np.array(sorted(plan), np.int64).reshape(-1, 5)
    scale = 1 << 40
    starts = rows[:, 0] * scale + rows[:, 1]

    def look(batches):
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            at = np.searchsorted(starts, batch.column(key).to_numpy() * scale + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(rows[at, 3]),
                 pa.array(rows[at, 4] + rank - rows[at, 1])], names=[*keep, "_group", "_number"])

    fields = ", ".join(f"{c} {dict(df.dtypes)[c]}" for c in keep)
    return df.select(*keep, *({key, "_rank"} - set(keep))).mapInArrow(
        look, f"{fields}, _group long, _number long")


def _turn(*columns):
    return F.shiftrightunsigned(F.xxhash64(*columns), 33)


def _histogram(df: DataFrame, column: str) -> dict[int, int]:
    return {r[0]: r[1] for r in df.groupBy(column).count().collect()}


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, groups: int = GROUPS) -> DataFrame:
    """Give each piece a sequence and an offset there, in few sequences.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``); other columns
    pass through.  Sequences have no gaps and none exceeds ``capacity``.  Rows
    that repeat are packed as often as they occur.  No rows give no rows.
    """
    columns = pieces.columns
    pieces = checkpoint(pieces.withColumn("_turn", _turn("doc_id", "piece")))
    counts = _histogram(pieces, "length")
    large = {k: n for k, n in counts.items() if k > capacity // SMALL}
    small = {k: n for k, n in counts.items() if k <= capacity // SMALL}
    spark, order = pieces.sparkSession, ["_turn", "doc_id", "piece", "start"]
    order = [c for c in order if c == "_turn" or c in columns]
    rounded = size_groups(large, groups)

    # Places of the rounded sizes: (size, first rank, count, 0, first sequence).
    sizes: dict[int, int] = {}
    for length, size in rounded.items():
        sizes[size] = sizes.get(size, 0) + large[length]
    places, sequences, used = [], 0, dict.fromkeys(sizes, 0)
    for times, chosen in configurations(sizes, capacity):
        for size in chosen:
            places.append((size, used[size], times, 0, sequences))
            used[size] += times
        sequences += times
    lookup = spark.createDataFrame([(k, v) for k, v in rounded.items()], "_length long, _size long")
    big = (pieces.join(F.broadcast(lookup), F.col("length") == F.col("_length"))
           .withColumn("_one", F.lit(1).cast("long")).drop("_length"))
    big = running_total(big, "_size", order, "_one", "_rank", rows=sum(large.values()))
    big = checkpoint(_place(big, "_size", places, columns)
                     .select(*columns, F.col("_number").alias("sequence_id")))

    gaps = (big.groupBy("sequence_id").agg((F.lit(capacity) - F.sum("length")).alias("_gap"))
            .filter("_gap > 0").select("sequence_id", "_gap", _turn("sequence_id").alias("_turn"),
                                       F.lit(1).cast("long").alias("_one")))
    gaps = checkpoint(gaps)
    open_ = _histogram(gaps, "_gap")
    plan = best_fit(small, open_, capacity)
    little = pieces.filter(F.col("length") <= capacity // SMALL).withColumn("_one", F.lit(1).cast("long"))
    little = running_total(little, "length", order, "_one", "_rank", rows=sum(small.values()))
    little = _place(little, "length", plan, columns)
    gaps = running_total(gaps, "_gap", ["_turn", "sequence_id"], "_one", "_rank", rows=sum(open_.values()))
    in_gap = (little.join(gaps.select("sequence_id", "_gap", "_rank"),
                          (F.col("_group") == F.col("_gap")) & (F.col("_number") == F.col("_rank")))
              .select(*columns, "sequence_id"))
    new = little.filter(F.col("_group") == capacity + 1).select(
        *columns, (F.col("_number") + F.lit(sequences)).alias("sequence_id"))
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), *order[1:])
              .rowsBetween(Window.unboundedPreceding, -1))
    return (big.unionByName(in_gap).unionByName(new)
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))))
