"""Removal of repeated passages by longest previous factors in suffix order.

The longest previous factor of a position is the longest string that starts there
and also starts earlier.  Bytes covered by one of at least :data:`LENGTH` bytes
are removed, so the first copy of a passage stays and later ones go.

One suffix array over a whole corpus has no place on a cluster, so suffixes are
first brought together by content.  A window of :data:`LENGTH` bytes belongs to
the smallest hash among its short substrings; equal windows have the same one.
Neighbouring windows mostly share it and travel as one snippet.  Snippets alone
with their hash have no earlier copy, and of snippets that are equal as a whole
only the first can hold anything new.  Where one hash has several different ones,
these are put in suffix order, and the nearest earlier positions on both sides of
a suffix give its longest previous factor.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm import text as T
from lethe.llm.tables import keyed_rows, sized
from lethe.session import checkpoint

LENGTH = 100
GRAM = 32
GROUP_BYTES = 1 << 20     # snippets that one suffix order holds, unless one hash has more
HOT_SNIPPETS = 20_000     # different ones with one hash; beyond, single windows are shuffled
LOOKUP_ROWS = 4_000_000   # hashes, or marks of a few bytes, that are sent to every executor
_U = np.uint64


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    rows = -(-len(values) // width)
    block = np.full(rows * width, ~_U(0))
    block[:len(values)] = values
    block = block.reshape(rows, width)
    ahead = np.minimum.accumulate(block, axis=1).ravel()
    behind = np.minimum.accumulate(block[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def snippets(chunk: T.Chunk, length: int = LENGTH, gram: int = GRAM):
    """Runs of windows that share one smallest substring: (its hash, text, start, windows,
    hash of all their bytes).  Two windows of a run are never equal."""
    sums = T.prefix_hash(chunk.data)
    at = np.arange(max(0, len(chunk.data) - gram + 1))
    hashes = T.range_hash(sums, at, at + gram)
    least = _smallest(hashes, length - gram + 1)
    new = np.ones(len(least) + 1, bool)
    new[1:-1] = (least[1:] != least[:-1]) | (hashes[:len(least)] == least)[:-1]
    new[chunk.offsets[chunk.offsets < len(new)]] = True
    cut = chunk.offsets[1:] - length + 1  # windows that would leave their text start here
    new[cut[(cut >= 0) & (cut < len(new))]] = True
    start = np.flatnonzero(new)
    start, end = start[:-1], start[1:]
    text = np.searchsorted(chunk.offsets, start, "right") - 1
    whole = start + length <= chunk.offsets[text + 1]
    start, end, text = start[whole], end[whole], text[whole]
    return least[start], text, start - chunk.offsets[text], end - start, T.range_hash(sums, start, end + length - 1)


def smaller_before(values: np.ndarray) -> np.ndarray:
    """For each entry, where the nearest smaller one before it is, or -1."""
    least, width = [values], 1
    while 2 * width < len(values):
        # The minimum of the ``2 * width`` entries that end at each place.
        last = least[-1].copy()
        last[width:] = np.minimum(last[width:], least[-1][:-width])
        least.append(last)
        width *= 2
    at = np.arange(len(values)) - 1
    for level in reversed(range(len(least))):
        larger = (at >= 0) & (least[level][at] > values)
        at = np.where(larger, np.maximum(at - (1 << level), -1), at)
    return at


def previous_factors(contents: list[bytes], docs: np.ndarray, starts: np.ndarray, length: int = LENGTH):
    """For every window in ``contents``, placed at (doc, start + offset): its place,
    and how many of its bytes, up to ``length``, also start at an earlier place.

    Windows are put in suffix order, equal ones by place.  Of all earlier places, the
    nearest in that order, before or after a suffix, shares most bytes with it.
    """
    sizes = np.array([len(c) for c in contents])
    windows = sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = (np.cumsum(sizes) - sizes)[owner] + offset
    doc, start = docs[owner], starts[owner] + offset
    place = np.lexsort((start, doc))
    doc, start = doc[place], start[place]
    data = np.frombuffer(b"".join(contents), np.uint8)
    suffix = np.zeros((len(at), -(-length // 8) * 8), np.uint8)  # whole machine words, compared at once
    suffix[:, :length] = np.lib.stride_tricks.sliding_window_view(data, length)[at[place]]
    order = np.argsort(suffix.view(f"S{suffix.shape[1]}").ravel(), kind="stable").astype(np.int32)
    suffix = suffix[order]
    words = suffix.view(np.uint64)
    before = smaller_before(order)
    after = len(order) - 1 - smaller_before(order[::-1])[::-1]
    factor = np.zeros(len(order), np.int64)
    for near in (before, after):
        mine = np.flatnonzero((near >= 0) & (near < len(order)))
        differ = words[mine] != words[near[mine]]
        word = differ.argmax(axis=1)
        byte = suffix.reshape(len(order), -1, 8)
        unlike = (byte[mine, word] != byte[near[mine], word]).argmax(axis=1)
        shared = np.where(differ[np.arange(len(mine)), word], 8 * word + unlike, length)
        factor[order[mine]] = np.maximum(factor[order[mine]], shared)
    return doc, start, factor


def _runs(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Consecutive window starts of one document joined to (doc, start, windows)."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)])) if len(doc) else doc
    last = np.append(new[1:], len(doc)) - 1 if len(doc) else new
    return doc[new], start[new], start[last] - start[new] + 1


def _placed(docs: DataFrame) -> DataFrame:
    """(doc_id, text, _doc): ``_doc`` is unique and follows doc_id.

    That is doc_id itself, unless it is missing or repeated somewhere; then rows are
    put in order and written with keys of their own.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    unclear = docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1")
    if unclear.isEmpty():
        return docs.withColumn("_doc", F.col("doc_id"))
    return keyed_rows(docs.repartitionByRange("doc_id", "text").sortWithinPartitions("doc_id", "text"), "_doc")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts
    earlier: in a document of smaller doc_id, or before in the same one.

    Texts count as UTF-8 bytes; strings never cross documents, and are judged on the
    input.  Returns per row doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs), kept_sha256 (of the bytes that stay) and kept (those bytes).  A null text
    is empty.  Rows without a doc_id come before all others, and rows that share one
    follow each other by their texts.
    """
    docs = _placed(docs)

    def cut(batches):
        for batch in batches:
            for chunk in T.chunks(batch.column("text")):
                key, text, start, windows, content = snippets(chunk, length)
                ids = batch.column("_doc").to_numpy()[chunk.first:chunk.first + chunk.texts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(ids[text]), pa.array(start.astype(np.int32)),
                     pa.array(windows.astype(np.int32)), pa.array(content.view(np.int64))],
                    names=["key", "_doc", "start", "windows", "content"])

    found = docs.select("_doc", "text").mapInArrow(
        cut, "key long, _doc long, start int, windows int, content long")
    shared = checkpoint(found.groupBy("key").count().filter("count > 1").select("key"))
    marks = checkpoint(found.join(sized(shared, LOOKUP_ROWS), "key"))
    firsts = checkpoint(marks.groupBy("key", "content", "windows").agg(F.min(F.struct("_doc", "start")).alias("first"))
                        .select("key", "first._doc", "first.start", "windows"))
    several = checkpoint(firsts.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"))
    firsts = checkpoint(firsts.join(sized(several, LOOKUP_ROWS), "key", "left"))

    mixed = (firsts.filter("n IS NOT NULL").groupBy("_doc")
             .agg(F.collect_list(F.struct("key", "start", "windows", "n")).alias("_marks")))
    mixed = sized(checkpoint(mixed), LOOKUP_ROWS, "_marks")
    inside = docs.join(mixed, "_doc").select("_doc", "text", "_marks")
    hot = F.filter("_marks", lambda m: m["n"] > HOT_SNIPPETS)
    kept = (firsts.filter("n IS NULL").select("_doc", "start", "windows")
            .unionByName(_in_suffix_order(inside.withColumn("_marks", F.filter("_marks", lambda m: m["n"] <= HOT_SNIPPETS)), length))
            .unionByName(_by_window(inside.withColumn("_marks", hot).filter(F.size("_marks") > 0), length)))
    again = sized(checkpoint(_repeated(marks, kept)), LOOKUP_ROWS, "_again")
    return _remove(docs.join(again, "_doc", "left"), length)


def _repeated(marks: DataFrame, kept: DataFrame) -> DataFrame:
    """(_doc, _again): runs of windows that are marked but not kept, in order."""

    def merge(batches):
        for batch in batches:
            lists = batch.column("_marks")
            doc = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            start, windows, step = (c.to_numpy().astype(np.int64) for c in lists.flatten().flatten())
            at, where = np.unique(np.concatenate([doc << 32 | start, doc << 32 | start + windows]), return_inverse=True)
            inside = np.cumsum(np.bincount(where, np.concatenate([step, -step]), len(at))) > 0
            edge = np.flatnonzero(np.diff(inside, prepend=False))
            first, last = at[edge[::2]], at[edge[1::2]]
            runs = pa.StructArray.from_arrays([pa.array((first & 0xFFFFFFFF).astype(np.int32)),
                                               pa.array((last - first).astype(np.int32))], names=["start", "windows"])
            cuts = np.searchsorted(first >> 32, np.arange(len(lists) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("_doc"), pa.ListArray.from_arrays(cuts, runs)],
                                             names=["_doc", "_again"])

    steps = (marks.select("_doc", "start", "windows", F.lit(1).alias("step"))
             .unionByName(kept.withColumn("step", F.lit(-1))))
    return (steps.groupBy("_doc").agg(F.collect_list(F.struct("start", "windows", "step")).alias("_marks"))
            .mapInArrow(merge, "_doc long, _again array<struct<start: int, windows: int>>")
            .filter(F.size("_again") > 0))


def _contents(batch: pa.RecordBatch, length: int):
    """(doc, key, start, bytes) of every marked snippet of a batch."""
    for doc, text, marks in zip(*(batch.column(c) for c in ("_doc", "text", "_marks"))):
        data = (text.as_py() or "").encode()
        for m in marks.as_py():
            yield doc.as_py(), m["key"], m["start"], data[m["start"]:m["start"] + m["windows"] + length - 1]


_FOUND = "_doc long, start int, windows int"


def _kept_batch(doc, start) -> pa.RecordBatch:
    doc, start, windows = _runs(np.asarray(doc, np.int64), np.asarray(start, np.int64))
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start.astype(np.int32)),
                                       pa.array(windows.astype(np.int32))], names=["_doc", "start", "windows"])


def _in_suffix_order(inside: DataFrame, length: int) -> DataFrame:
    """Windows of marked snippets whose longest previous factor is shorter, hash by hash."""

    def take(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = list(_contents(batch.slice(at, 500), length))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], t) for i, t in
                     ((1, pa.int64()), (0, pa.int64()), (2, pa.int32()), (3, pa.binary()))],
                    names=["key", "_doc", "start", "data"])

    def order(batches):
        keys, held, size = [], [], 0
        for batch in batches:
            for key, doc, start, data in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= GROUP_BYTES and keys[-1] != key:
                    yield settle(held)
                    keys, held, size = [], [], 0
                keys.append(key)
                held.append((data, doc, start))
                size += len(data)
        if held:
            yield settle(held)

    def settle(held):
        data, doc, start = zip(*held)
        doc, start, factor = previous_factors(list(data), np.array(doc), np.array(start), length)
        return _kept_batch(doc[factor < length], start[factor < length])

    snips = inside.mapInArrow(take, "key long, _doc long, start int, data binary")
    return snips.repartition("key").sortWithinPartitions("key").mapInArrow(order, _FOUND)


def _by_window(inside: DataFrame, length: int) -> DataFrame:
    """The same for hashes with very many snippets: each window is a row, and equal
    ones are reduced to the first before and after the shuffle."""

    def take(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                for doc, _, start, data in _contents(batch.slice(row, 1), length):
                    at = np.arange(len(data) - length + 1)
                    some = np.frombuffer(data, np.uint8)
                    hashes = T.range_hash(T.prefix_hash(some), at, at + length)
                    other = T.range_hash(T.prefix_hash(some[::-1].copy()), len(data) - length - at, len(data) - at)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes.view(np.int64)), pa.array(other.view(np.int64)),
                         pa.array(np.full(len(at), doc)), pa.array((at + start).astype(np.int32))],
                        names=["a", "b", "_doc", "start"])

    return (inside.mapInArrow(take, "a long, b long, _doc long, start int")
            .groupBy("a", "b").agg(F.min(F.struct("_doc", "start")).alias("first"))
            .select("first._doc", "first.start", F.lit(1).alias("windows")))


def _remove(docs: DataFrame, length: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for doc, text, again in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "_again"))):
                    data = (text or "").encode()
                    left, end, spans = [], 0, 0
                    for m in again or ():
                        if m["start"] > end or not spans:
                            left.append(data[end:m["start"]])
                            spans += 1
                        end = m["start"] + m["windows"] + length - 1
                    left = b"".join(left) + data[end:]
                    rows.append((doc, len(data), len(data) - len(left), spans, hashlib.sha256(left).hexdigest(), left))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], t) for i, t in enumerate(
                        (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return docs.select("doc_id", "text", "_again").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
