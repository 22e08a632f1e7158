"""Token-id files: whole texts as ids, packed into 64-bit words by Simple-8b.

A data set is a Parquet folder whose rows are segments of up to a few thousand
documents in ascending doc_id order.  A segment holds its documents' ids and
lengths and one packed payload.  Payload words carry a 4-bit selector and 60
bits of data; ids are packed in blocks of :data:`BLOCK` that start at stored
word offsets, so a reader decodes all blocks side by side.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lethe.llm.tokens import encoder, slices, texts

BLOCK = 1024
# Selector s packs COUNTS[s] values of WIDTHS[s] bits.  Selector 0 is the escape:
# the word that follows holds one value of up to 64 bits.  Selector 1 is a run of zeros.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_U = np.uint64


_STEPS = np.unique(WIDTHS[1:])                 # the widths a selector can have
_RANK = np.searchsorted(_STEPS, WIDTHS).astype(np.uint8)
_SMALL = np.searchsorted(2 ** _STEPS[:-1], np.arange(1 << 16), "right").astype(np.uint8)


def _width_ranks(values: np.ndarray) -> np.ndarray:
    """For each value, the number of selector widths too small for it."""
    if len(values) and int(values.max()) < len(_SMALL):
        return _SMALL[values.astype(np.uint16)]
    out = np.zeros(len(values), np.uint8)
    for bits in _STEPS:
        out += values >= _U(1 << int(bits))
    return out


def _selectors(values: np.ndarray, room: np.ndarray) -> np.ndarray:
    """For each position, the selector that packs most values from there on.

    ``room`` is how many values are left in the position's block.
    """
    widest = _width_ranks(values)  # of the next ``reach`` values
    best = np.where(widest >= len(_STEPS), 0, 15).astype(np.uint8)
    reach = 1
    for s in range(14, 0, -1):
        count = int(COUNTS[s])
        while reach < count:
            step = min(reach, count - reach)
            later = widest[step:]
            widest[:len(later)] = np.maximum(widest[:len(later)], later)
            reach += step
        np.putmask(best, (widest <= _RANK[s]) & (room >= count), s)
    return best


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple-8b words of unsigned 64-bit values, and where each block starts.

    All blocks are walked in step, one word of each at a time.
    """
    values = np.asarray(values, np.uint64)
    n = len(values)
    starts = np.arange(0, n, BLOCK)
    ends = np.minimum(starts + BLOCK, n)
    best = _selectors(values, (np.repeat(ends, ends - starts) - np.arange(n)).astype(np.int16))
    jump = COUNTS[best]
    at, live = starts.copy(), np.arange(len(starts))
    seen = []
    while len(live):
        now = at[live]
        seen.append(now)
        now = now + jump[now]
        at[live] = now
        live = live[now < ends[live]]
    if not seen:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.sort(np.concatenate(seen))
    chosen = best[first]
    size = np.where(chosen == 0, 2, 1)
    place = np.cumsum(size) - size
    words = np.zeros(int(size.sum()), np.uint64)
    for s in range(2, 16):
        mine = first[chosen == s]
        word = np.full(len(mine), s, np.uint64) << _U(60)
        for i in range(int(COUNTS[s])):
            word |= values[mine + i] << _U(i * int(WIDTHS[s]))
        words[place[chosen == s]] = word
    words[place[chosen == 1]] = _U(1 << 60)
    words[place[chosen == 0] + 1] = values[first[chosen == 0]]
    return words, place[np.searchsorted(first, starts)]


def unpack(words: np.ndarray, blocks: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that :func:`pack` packed."""
    out = np.zeros(n, np.uint64)
    limits = np.append(blocks[1:], len(words))
    at, to, live = blocks.copy(), np.arange(len(blocks)) * BLOCK, np.arange(len(blocks))
    while len(live):
        here, put = at[live], to[live]
        word = words[here]
        chosen = (word >> _U(60)).astype(np.int64)
        for s in np.unique(chosen):
            own = chosen == s
            if s == 0:
                out[put[own]] = words[here[own] + 1]
            elif s > 1:
                mask = _U((1 << int(WIDTHS[s])) - 1)
                for i in range(int(COUNTS[s])):
                    out[put[own] + i] = (word[own] >> _U(i * int(WIDTHS[s]))) & mask
        at[live] = here + np.where(chosen == 0, 2, 1)
        to[live] = put + COUNTS[chosen]
        live = live[at[live] < limits[live]]
    return out


_SEGMENT = ("file long, segment long, n_tokens long, unnamed long, doc_ids binary, lengths binary, "
            "words binary, blocks binary")


def write_token_files(docs: DataFrame, target: str, vocabulary: str, end_id: int = 0) -> None:
    """Encode every whole text, end each document with ``end_id`` and write the
    ids to a new folder ``target`` in ascending doc_id order.

    A null text is empty: its document holds the end id alone.  Rows without a
    doc_id come first; a segment counts them as unnamed.  Rows that repeat a doc_id
    are all written.  An empty table gives a folder without
    segments.  Files hold consecutive ranges of doc_id, numbered in that order.
    """

    def encode(batches):
        from pyspark import TaskContext

        number, file = 0, TaskContext.get().partitionId()
        encode_texts = encoder(vocabulary).encode
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch):
                ids = [one + end for one in encode_texts(texts(part))]
                lengths = np.array([len(x) // 4 for x in ids], np.int64)
                words, blocks = pack(np.frombuffer(b"".join(ids), "<u4"))
                yield pa.RecordBatch.from_pylist([{
                    "file": file, "segment": number, "n_tokens": int(lengths.sum()),
                    "unnamed": part.column("doc_id").null_count,
                    "doc_ids": part.column("doc_id").fill_null(0).to_numpy().astype("<i8").tobytes(),
                    "lengths": lengths.astype("<i8").tobytes(), "words": words.astype("<u8").tobytes(),
                    "blocks": blocks.astype("<i8").tobytes()}], _ARROW)
                number += 1

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, _SEGMENT).write.mode("errorifexists").parquet(target))


_ARROW = pa.schema([("file", pa.int64()), ("segment", pa.int64()), ("n_tokens", pa.int64()),
                    ("unnamed", pa.int64()), ("doc_ids", pa.binary()), ("lengths", pa.binary()), ("words", pa.binary()),
                    ("blocks", pa.binary())])


def read_segments(columns: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, lengths and all token ids of one stored segment."""
    lengths = np.frombuffer(columns["lengths"], "<i8")
    ids = unpack(np.frombuffer(columns["words"], "<u8"), np.frombuffer(columns["blocks"], "<i8"),
                 int(lengths.sum()))
    return np.frombuffer(columns["doc_ids"], "<i8"), lengths, ids


def token_file_digest(spark: SparkSession, target: str) -> DataFrame:
    """Read the files back: each document's place in the id stream, its length
    and the CRC-32 of its ids as little-endian unsigned 32-bit integers."""
    stored = spark.read.parquet(target)
    files = stored.groupBy("file").agg(F.sum("n_tokens").alias("_size"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select(F.col("file").alias("_file"),
                         F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("file").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = (stored.select("file", "segment", "n_tokens")
              .withColumn("_in_file", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
              .join(files, F.col("file") == F.col("_file"))
              .select("file", "segment", (F.col("_before") + F.col("_in_file")).alias("start")))

    def digest(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                doc_ids, lengths, ids = read_segments(one)
                ends = np.cumsum(lengths)
                data = memoryview(ids.astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(lengths), one["file"])),
                    pa.array(np.full(len(lengths), one["segment"])),
                    pa.array(doc_ids, mask=np.arange(len(doc_ids)) < one["unnamed"]), pa.array(ends - lengths), pa.array(lengths),
                    pa.array([zlib.crc32(data[4 * (e - k):4 * e]) for e, k in
                              zip(ends.tolist(), lengths.tolist())], pa.int64())],
                    names=["_f", "_s", "doc_id", "_at", "n_tokens", "ids_crc32"])

    docs = stored.select("file", "segment", "unnamed", "doc_ids", "lengths", "words", "blocks").mapInArrow(
        digest, "_f long, _s long, doc_id long, _at long, n_tokens long, ids_crc32 long")
    return (docs.join(starts, (F.col("_f") == F.col("file")) & (F.col("_s") == F.col("segment")))
            .select("doc_id", (F.col("start") + F.col("_at")).alias("start"), "n_tokens", "ids_crc32"))


def default_vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
