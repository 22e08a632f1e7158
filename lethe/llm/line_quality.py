"""Quality rules: repetition within a text, and lines that a host repeats.

Navigation, notices and licences recur on many pages of a host.  Normalised
lines are hashed and counted over the host's distinct documents; lines above a
share of them are taken as furniture and removed, and a document that mostly
consists of furniture is rejected.  Copies of one document are no evidence of furniture, so
documents of a host with the same set of lines count once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lethe.llm import text as T
from lethe.llm.tables import keyed_rows, sized
from lethe.session import checkpoint

LINE_SHARE = 0.02     # of a host's documents
LINE_DOCUMENTS = 20   # and at least so many
KEPT_WORDS = 0.3      # a document needs this share of its words outside furniture
MIN_WORDS = 10
MAX_REPEATED = 20     # per cent of words in repeated windows
WINDOW = 5
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NORMAL = T.LOWER.copy()
_NORMAL[48:58] = 48  # any digit
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeats(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hash occurs twice in its text, and whether it did earlier."""
    keys = T.mix(hashes + T.mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    again[order[1:]] = same
    return twice, again


def _measure(chunk: T.Chunk) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts per text; and for lines with a word: text, normalised hash, words, number in the text."""
    data, offsets = chunk.data, chunk.offsets
    words = T.words(chunk)
    hashes = T.range_hash(T.prefix_hash(data), words.starts, words.ends)
    n_words = np.diff(words.first)

    windows = T.window_hash(hashes, WINDOW)
    inside = words.text[:len(windows)] == words.text[WINDOW - 1:] if len(windows) else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    twice, _ = _repeats(windows[at], words.text[at])
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, at[twice], 1)
    np.add.at(cover, at[twice] + WINDOW, -1)
    repeated = np.cumsum(cover[:-1]) > 0

    # Lines end at a line feed or at the end of a text.
    feeds = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], feeds + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    feed = data[ends - 1] == 10 if len(ends) else np.zeros(0, bool)
    per_line = np.diff(np.searchsorted(words.starts, np.append(starts, len(data))))
    solid = per_line > 0
    starts, ends, per_line = starts[solid], (ends - feed)[solid], per_line[solid]
    text = np.searchsorted(offsets, starts, "right") - 1
    number = np.searchsorted(feeds, starts) - np.searchsorted(feeds, offsets[text])
    _, again = _repeats(T.range_hash(T.prefix_hash(data), starts, ends), text)

    # A normalised line: its words in order, lower case, digits alike.
    plain = T.range_hash(T.prefix_hash(_NORMAL[data]), words.starts, words.ends)
    first = np.searchsorted(words.starts, starts)
    place = np.arange(len(plain)) - np.repeat(first, per_line)
    up, _ = T.powers(int(per_line.max()) + 1 if len(per_line) else 1)
    normal = T.mix(np.add.reduceat(plain * up[place], first)) if len(first) else plain[:0]
    lead = (data & 0xC0) != 0x80
    letters = lead & ~T.SPACE[data]
    return ({"n_words": n_words, "word_chars": T.totals(letters, offsets),
             "n_symbols": T.totals(_SYMBOL[data], offsets),
             "n_dup_lines": np.bincount(text[again], minlength=chunk.texts),
             "n_repeat_words": T.totals(repeated, words.first)}, text, normal, per_line, number)


def measure_documents(docs: DataFrame) -> DataFrame:
    """Per row: _row, host, the counts of :data:`COUNTS` and its lines with a word as
    an array of (hash, words, number), the first line of a text being number 0."""

    def run(batches):
        for batch in batches:
            for chunk in T.chunks(batch.column("text")):
                counts, text, normal, per_line, number = _measure(chunk)
                own = batch.slice(chunk.first, chunk.texts)
                at = np.searchsorted(text, np.arange(chunk.texts + 1)).astype(np.int32)
                lines = pa.ListArray.from_arrays(at, pa.StructArray.from_arrays(
                    [pa.array(normal.view(np.int64)), pa.array(per_line.astype(np.int64)), pa.array(number.astype(np.int32))],
                    names=["hash", "words", "number"]))
                yield pa.RecordBatch.from_arrays(
                    [own.column("_row"), own.column("host"),
                     *(pa.array(counts[c].astype(np.int64)) for c in COUNTS), lines],
                    names=["_row", "host", *COUNTS, "lines"])

    fields = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("_row", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"), "text").mapInArrow(
        run, f"_row long, host string, {fields}, lines array<struct<hash: long, words: long, number: int>>")


def furniture_lines(measured: DataFrame, share: float = LINE_SHARE,
                    documents: int = LINE_DOCUMENTS) -> DataFrame:
    """(host, hash) of lines on more than ``share`` of a host's distinct documents,
    and on more than ``documents`` of them."""
    own = (measured.select("host", F.array_sort(F.array_distinct("lines.hash")).alias("lines"))
           .withColumn("_set", F.xxhash64("lines", F.size("lines"))))
    own = own.groupBy("host", "_set").agg(F.first("lines").alias("lines"))
    per_host = own.groupBy("host").agg(F.count("*").alias("_documents")).withColumnRenamed("host", "_host")
    lines = (own.select("host", F.explode("lines").alias("hash"))
             .groupBy("host", "hash").agg(F.count("*").alias("_n")).filter(F.col("_n") > documents))
    return (lines.join(per_host, F.col("host") == F.col("_host"))
            .filter(F.col("_n") > share * F.col("_documents")).select("host", "hash"))


def _without_lines(text: Column, gone: Column) -> Column:
    """``text`` without the lines of the sorted numbers ``gone``."""
    lines = F.split(text, "\n", -1)
    before, after = F.concat(F.array(F.lit(-1)), gone), F.concat(gone, F.array(F.size(lines)))
    return F.array_join(F.flatten(F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1))), "\n")


def clean_documents(docs: DataFrame, share: float = LINE_SHARE, documents: int = LINE_DOCUMENTS,
                    kept_words: float = KEPT_WORDS) -> DataFrame:
    """All rows and columns of ``docs``, with ``text`` freed of furniture lines, and a
    struct ``quality`` of the counts of :data:`COUNTS`, base_failed and kept.

    The counts and base_failed are about the text as it came.  Words are runs of
    characters other than space, tab and line ends.  base_failed: fewer than ten
    words, or over a fifth of them in five-word windows that occur twice in the
    text.  kept: not base_failed, and at least ``kept_words`` of the words are left
    without the furniture of the row's source (null is a source too).  A null or
    empty text has no words and fails.  Rows that repeat are judged alike.
    """
    rows = keyed_rows(docs)
    measured = checkpoint(measure_documents(rows))
    common = checkpoint(furniture_lines(measured, share, documents))
    lost = (measured.select("_row", "host", F.explode("lines").alias("line"))
            .select("_row", "host", "line.hash", "line.words", "line.number")
            .join(sized(common), ["host", "hash"])
            .groupBy("_row").agg(F.sum("words").alias("_lost"), F.array_sort(F.collect_list("number")).alias("_gone")))
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
    left = F.col("n_words") - F.coalesce(F.col("_lost"), F.lit(0))
    judged = checkpoint(measured.join(lost, "_row", "left").select("_row", "_gone", F.struct(
        *COUNTS, base_failed.alias("base_failed"),
        (~base_failed & (left >= kept_words * F.col("n_words"))).alias("kept")).alias("quality")))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(_without_lines(F.col("text"), F.col("_gone")))
    return rows.join(sized(judged), "_row").withColumn("text", text).select(*docs.columns, "quality")


def judge_documents(docs: DataFrame, share: float = LINE_SHARE, documents: int = LINE_DOCUMENTS,
                    kept_words: float = KEPT_WORDS) -> DataFrame:
    """Per row of ``docs``: doc_id and what :func:`clean_documents` finds of its quality."""
    cleaned = clean_documents(docs.select("doc_id", "source", "text"), share, documents, kept_words)
    return cleaned.select(F.col("doc_id").cast("long").alias("doc_id"), "quality.*")
