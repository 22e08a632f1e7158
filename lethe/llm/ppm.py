"""Language-model scores by prediction by partial matching.

Training counts which byte follows every context of up to :data:`ORDER` bytes.
The probability of a byte comes from the longest known context in which it has
been seen; each context on the way that lacks it costs an escape, whose chance is
estimated from how many different bytes the context has had, and the bytes of
that context are excluded from the shorter one.

Every context of the corpus counts, so the model grows with it.  It is a table with
a row for each run of bytes that occurs, spread over the cluster.  A bounded number
of the most frequent runs, which make up most of any text, is looked up in memory;
the others meet their rows by a join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lethe.llm import text as T
from lethe.session import checkpoint

ORDER = 4
COMMON_GRAMS = 2.0 ** -21    # of all positions; at most 2**21 runs are looked up in memory
COMMON_SHARE = 2.0 ** -19    # of all words; at most 2**19 words are looked up in memory
MARK = 0xFF                  # stands around texts; no UTF-8 text holds it
SMOOTHING = 0.1
TRAINING = 10                # documents whose id's CRC-32 leaves remainder 0 are held out
_U = np.uint64


def marked(chunk: T.Chunk, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """The chunk's bytes with ``order`` marks before each text and one after it;
    and where the scored part of each text (its bytes and end mark) starts."""
    offsets = chunk.offsets
    starts = offsets[:-1] + np.arange(1, chunk.texts + 1) * order + np.arange(chunk.texts)
    out = np.full(len(chunk.data) + (order + 1) * chunk.texts, MARK, np.uint8)
    out[np.arange(len(chunk.data)) + np.repeat(starts - offsets[:-1], np.diff(offsets))] = chunk.data
    return out, starts


def text_grams(chunk: T.Chunk, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Each run of ``order`` + 1 bytes that ends in a text or its end mark, as one
    number, text after text; and the text it belongs to."""
    data, starts = marked(chunk, order)
    grams = np.zeros(max(0, len(data) - order), np.uint64)
    for i in range(order + 1):
        grams = (grams << _U(8)) | data[i:len(data) - order + i]
    length = np.diff(chunk.offsets) + 1
    text = np.repeat(np.arange(chunk.texts), length)
    within = np.arange(len(text)) - np.repeat(np.cumsum(length) - length, length)
    return grams[starts[text] - order + within].view(np.int64), text


def count_grams(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """(gram, trained, n): how often each run of ``order`` + 1 bytes occurs in the
    rows that are not held out, and in all."""

    def count(batches):
        for batch in batches:
            for held in (False, True):
                column = batch.filter(pc.equal(batch.column("held_out"), held)).column("text")
                for chunk in T.chunks(column):
                    gram, n = np.unique(text_grams(chunk, order)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(n * (not held)), pa.array(n)],
                                                     names=["gram", "trained", "n"])

    return (docs.select("held_out", "text").mapInArrow(count, "gram long, trained long, n long")
            .groupBy("gram").agg(F.sum("trained").alias("trained"), F.sum("n").alias("n")))


def gram_scores(grams: DataFrame, order: int = ORDER) -> DataFrame:
    """(gram, n, score): the log10 probability of each run's last byte after the others.

    Orders are worked out from the shortest context on.  What a context leaves to
    the shorter one is shared by the bytes it has not had, in proportion to their
    probability there; the sum of these follows from the shorter context's counts.
    """
    shorter = None
    for size in range(order + 1):
        own = (grams.groupBy(F.col("gram").bitwiseAND((1 << (8 * (size + 1))) - 1).alias("gram"))
               .agg(F.sum("trained").alias("trained"), F.sum("n").alias("n"))
               .withColumn("_context", F.shiftright("gram", 8)))
        seen = F.col("trained") > 0
        context = Window.partitionBy("_context")  # at most one row for each byte
        total, kinds = F.sum("trained").over(context), F.sum(seen.cast("long")).over(context)
        if shorter is None:
            own = own.withColumns({"_total": total, "_kinds": kinds})
            fallback = F.greatest("_kinds", F.lit(1)) / F.greatest(F.col("_total") + F.col("_kinds"), F.lit(1)) / (256 - F.col("_kinds"))
        else:
            own = own.join(shorter, F.col("gram").bitwiseAND((1 << (8 * size)) - 1) == F.col("_gram"))
            own = own.withColumns({"_total": total, "_kinds": kinds,
                                   "_had": F.sum(F.when(seen, F.col("_trained")).otherwise(0)).over(context)})
            left = (F.col("_all") - F.col("_had")) / F.col("_all")
            escape = F.col("_kinds") / (F.col("_total") + F.col("_kinds"))
            fallback = F.when(F.col("_total") > 0, escape * F.col("_p") / left).otherwise(F.col("_p"))
        own = own.withColumn("p", F.when(seen, F.col("trained") / (F.col("_total") + F.col("_kinds"))).otherwise(fallback))
        shorter = own.select(F.col("gram").alias("_gram"), F.col("trained").alias("_trained"), F.col("p").alias("_p"),
                             (F.col("_total") + F.col("_kinds")).alias("_all"))
    return own.select("gram", "n", F.log10("p").alias("score"))


def _word_counts(batch: pa.RecordBatch):
    """Per chunk: its first text, the number of texts, words' hashes and texts."""
    for chunk in T.chunks(batch.column("text")):
        data = T.LOWER[chunk.data]
        words = T.words(chunk)
        yield chunk, words, T.range_hash(T.prefix_hash(data), words.starts, words.ends)


def _look_up(chunk: T.Chunk, known: np.ndarray, terms: np.ndarray, order: int) -> tuple[np.ndarray, pa.Array]:
    """Per text, the summed scores of its known runs of bytes, and a list of the others."""
    grams, text = text_grams(chunk, order)
    gram, at = np.unique(grams, return_inverse=True)
    place = np.minimum(np.searchsorted(known, gram), max(0, len(known) - 1))
    hit = known[place] == gram if len(known) else np.zeros(len(gram), bool)
    term = np.where(hit, terms[place], 0.0) if len(known) else np.zeros(len(gram))
    rare = np.flatnonzero(~hit[at])
    cuts = np.searchsorted(text[rare], np.arange(chunk.texts + 1)).astype(np.int32)
    return np.bincount(text, term[at], chunk.texts), pa.ListArray.from_arrays(cuts, pa.array(grams[rare]))


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Per row: the model's score and that of single words, as a base line.

    Documents whose doc_id, as text, has a CRC-32 divisible by ten are held out;
    model and word counts come from all others.  Returns doc_id, held_out,
    n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (log10, words by smoothed frequency) and score (log10 probability
    of the text's bytes and its end).  A null text is empty; a null doc_id is
    text like any other missing value, and trains.  Repeated rows train as often
    as they occur.  With nothing to train on, all bytes are equally likely.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % TRAINING == 0,
                                  F.lit(False)).alias("held_out"))
    spark, training = docs.sparkSession, docs.filter("NOT held_out")
    grams = checkpoint(gram_scores(checkpoint(count_grams(docs, order)), order))
    positions = grams.agg(F.sum("n")).first()[0] or 0
    often = grams.filter(F.col("n") >= COMMON_GRAMS * positions).orderBy("gram").select("gram", "score").toArrow()
    frequent_grams = spark.sparkContext.broadcast((often["gram"].to_numpy(), often["score"].to_numpy()))

    def count(batches):
        for batch in batches:
            hashes = [h for _, _, h in _word_counts(batch)]
            keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["word", "n"])

    words = checkpoint(training.select("text").mapInArrow(count, "word long, n long")
                       .groupBy("word").agg(F.sum("n").alias("n")))
    ends = training.count()
    kinds, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    kinds, total = kinds + (ends > 0), total + ends
    known = words.filter(F.col("n") >= COMMON_SHARE * total).orderBy("word").toArrow()
    common = spark.sparkContext.broadcast((known["word"].to_numpy(), known["n"].to_numpy()))
    under = total + SMOOTHING * (kinds + 1)
    end_term = float(np.log10((ends + SMOOTHING) / under))

    def score(batches):
        known_grams, gram_terms = frequent_grams.value
        keys, seen = common.value
        terms = np.log10((seen + SMOOTHING) / under)
        for batch in batches:
            for chunk, found, hashes in _word_counts(batch):
                word, at, n = np.unique(hashes.view(np.int64), return_inverse=True, return_counts=True)
                place = np.minimum(np.searchsorted(keys, word), max(0, len(keys) - 1))
                hit = keys[place] == word if len(keys) else np.zeros(len(word), bool)
                term = np.where(hit, terms[place], 0.0) if len(keys) else np.zeros(len(word))
                frequent = hit[at]
                rare = np.flatnonzero(~frequent)
                text = found.text
                own = batch.slice(chunk.first, chunk.texts)
                cuts = np.searchsorted(text[rare], np.arange(chunk.texts + 1)).astype(np.int32)
                scores, rare_grams = _look_up(chunk, known_grams, gram_terms, order)
                yield pa.RecordBatch.from_arrays([
                    own.column("doc_id"), own.column("held_out"), pa.array(np.diff(found.first) + 1),
                    pa.array(np.bincount(text, frequent, chunk.texts).astype(np.int64)),
                    pa.array(np.bincount(text, term[at], chunk.texts).astype(float)),
                    pa.array(scores), pa.ListArray.from_arrays(cuts, pa.array(hashes[rare].view(np.int64))), rare_grams],
                    names=["doc_id", "held_out", "n_tokens", "_known", "_base", "_score", "_rare", "_grams"])

    scored = checkpoint(docs.mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, _known long, _base double, _score double, "
               "_rare array<long>, _grams array<long>").withColumn("_row", F.monotonically_increasing_id()))
    # What is too rare for the lists in memory meets its counts and scores by a shuffle.
    rare = scored.select("_row", F.explode("_rare").alias("word")).join(words, "word", "left").select(
        "_row", F.col("n").isNotNull().cast("long").alias("_more"),
        F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) / F.lit(float(under))).alias("_rest"), F.lit(0.0).alias("_bytes"))
    rare_grams = scored.select("_row", F.explode("_grams").alias("gram")).join(grams, "gram").select(
        "_row", F.lit(0).cast("long").alias("_more"), F.lit(0.0).alias("_rest"), F.col("score").alias("_bytes"))
    rare = rare.unionByName(rare_grams).groupBy("_row").agg(*(F.sum(c).alias(c) for c in ("_more", "_rest", "_bytes")))
    zero = F.lit(0)
    return scored.join(rare, "_row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("_known") + F.coalesce("_more", zero) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("_base") + F.coalesce("_rest", F.lit(0.0)) + end_term).alias("base_score"),
        (F.col("_score") + F.coalesce("_bytes", F.lit(0.0))).alias("score"))

