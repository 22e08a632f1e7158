import math
import re
import zlib
from collections import Counter

import pytest

from lethe.llm import ppm

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_probability(history: bytes, byte: int, counts: dict) -> float:
    """Prediction by partial matching, context by context, for one byte."""
    used = {b for c in counts.values() for b in c}
    spread = {b: 1 / (len(used) + 1) for b in [*used, None]}
    for size in range(ppm.ORDER + 1):
        seen = counts.get(history[len(history) - size:] if size else b"")
        if not seen:
            break
        total, left = sum(seen.values()), sum(p for b, p in spread.items() if b not in seen)
        escape = len(seen) if left > 0 else 0
        spread = {b: (seen[b] if b in seen else escape * p / left) / (total + escape) for b, p in spread.items()}
    return spread[byte] if byte in used else spread[None] / (256 - len(used))


@pytest.mark.parametrize("share", [ppm.COMMON_GRAMS, 0.001, 2.0])
def test_scores_match_a_context_by_context_model(documents, monkeypatch, share):
    monkeypatch.setattr(ppm, "COMMON_GRAMS", share)
    check_scores(documents)


def test_rare_contexts_count_in_a_large_corpus(spark, documents):
    filler = spark.createDataFrame([(900, "word. " * 50_000)], "doc_id long, text string")
    check_scores(documents.select("doc_id", "text").unionByName(filler))


def check_scores(documents):
    rows = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    held = {d: zlib.crc32(str(d).encode()) % 10 == 0 for d in rows}
    mark, counts, words = bytes([ppm.MARK]), {}, Counter()
    fold = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t)
    for d, text in rows.items():
        if not held[d]:
            data = mark * ppm.ORDER + text.encode() + mark
            for i in range(ppm.ORDER, len(data)):
                for size in range(ppm.ORDER + 1):
                    counts.setdefault(data[i - size:i], Counter())[data[i]] += 1
            words.update([*WORD.findall(fold(text)), None])
    total, kinds = sum(words.values()), len(words)
    for r in ppm.score_documents(documents).collect():
        text = rows[r["doc_id"]]
        tokens = [*WORD.findall(fold(text)), None]
        assert r["held_out"] == held[r["doc_id"]] and r["train_tokens"] == total
        assert (r["n_tokens"], r["n_known"]) == (len(tokens), sum(words[t] > 0 for t in tokens))
        base = sum(math.log10((words[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in tokens)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        if len(text) < 3000:
            data = mark * ppm.ORDER + text.encode() + mark
            score = sum(math.log10(slow_probability(data[i - ppm.ORDER:i], data[i], counts)) for i in range(ppm.ORDER, len(data)))
            assert math.isclose(r["score"], score, rel_tol=1e-4), text[:40]


def test_held_out_prose_is_likelier_than_noise(spark, documents):
    text = "the miller counts the sacks of grain before the sun has cleared the water"
    held = [i for i in range(1000, 2000) if zlib.crc32(str(i).encode()) % 10 == 0][:2]
    more = spark.createDataFrame([*zip(held, (text, "".join(sorted(text))))], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in
              ppm.score_documents(documents.select("doc_id", "text").unionByName(more)).collect()}
    assert scores[held[0]] > scores[held[1]] / 2


def test_no_documents(no_documents):
    assert ppm.score_documents(no_documents).count() == 0
