import hashlib
import os

import numpy as np
import pytest

from lethe.llm import repeats


def expected(texts):
    seen, out = set(), {}
    for doc, text in sorted(texts):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 99):
            window = data[i:i + 100]
            if window in seen:
                gone.update(range(i, i + 100))
            seen.add(window)
        left = bytes(b for i, b in enumerate(data) if i not in gone)
        out[doc] = (len(data), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(left).hexdigest())
    return out


@pytest.mark.parametrize("hot", [repeats.HOT_SNIPPETS, 2])
def test_later_copies_go_and_first_stay(spark, documents, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT_SNIPPETS", hot)
    texts = [(r["doc_id"], r["text"]) for r in documents.collect()]
    base = " ".join(f"passage{i * i % 97}" for i in range(60))
    texts += [(500 + i, f"{'lead' * i} {base[i * 7:400 - i]} own{i} {base[:120 + i]}") for i in range(12)]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in repeats.remove_repeats(df).collect()}
    want = expected(texts)
    assert {d: (got[d], want[d]) for d in want if got[d] != want[d]} == {}


def test_previous_factors_are_the_longest_earlier_matches():
    rng = np.random.default_rng(3)
    contents = [bytes(rng.choice(list(b"ab"), n).tolist()) for n in (12, 30, 12, 45, 13)] + [b"a" * 25]
    contents.append(contents[1])
    docs, starts = np.array([5, 2, 9, 2, 7, 1, 8]), np.array([0, 60, 3, 10, 0, 4, 2])
    doc, start, factor = repeats.previous_factors(contents, docs, starts, 12)
    windows = {(d, s + i): c[i:i + 12] for c, d, s in zip(contents, docs, starts) for i in range(len(c) - 11)}
    want = {at: max((len(os.path.commonprefix([w, windows[other]])) for other in windows if other < at), default=0)
            for at, w in windows.items()}
    assert dict(zip(zip(doc, start), factor)) == want


def test_missing_and_repeated_ids(spark, documents):
    line = " ".join(f"shared{i}" for i in range(40))
    rows = [(None, "x" * 30), (None, line), (5, line + " one"), (5, "short"), (5, "zz " + line), (2, "own " * 9)]
    out = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in out)
    n = len(line)
    assert found == [(0, 30, 0), (0, n, 0), (2, 36, 0), (5, 5, 0), (5, n + 3, n), (5, n + 4, n)]


def test_no_documents(no_documents):
    assert repeats.remove_repeats(no_documents).count() == 0
