import random
import re
import tracemalloc
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from lethe.llm import shingle_join
from lethe.llm.shingle_join import group_rows, near_duplicates, segment_keys, shingle_sets
from lethe.llm.tables import share_package
from lethe.session import work_root


def components(texts, size, similarity):
    sets = {}
    for doc, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= similarity * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(sets[d]), find(d)) for d in docs}


@pytest.mark.parametrize("size,similarity", [(4, 85), (5, 80)])
def test_links_match_all_pairs(spark, documents, size, similarity):
    rng = random.Random(size)
    texts = [(r["doc_id"], r["text"]) for r in documents.collect()]
    for group in range(25):
        words = [f"g{group}w{rng.randrange(60)}" for _ in range(rng.choice([6, 12, 25, 80, 300]))]
        for _ in range(rng.randrange(1, 7)):
            texts.append((1000 + len(texts), " ".join(words)))
            words = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 40 + 1)):  # a chain of small edits
                words[rng.randrange(len(words))] = f"e{rng.randrange(999)}"
    df = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(df, size, similarity).collect()}
    assert got == components(texts, size, similarity)


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(1)
    new = lambda n: rng.integers(0, 2 ** 64, n, dtype=np.uint64)
    for _ in range(1500):
        a = np.unique(new(int(rng.integers(5, 60) if rng.random() < 0.6 else rng.integers(60, 900))))
        kept = rng.permutation(a)[: len(a) - int(rng.integers(0, len(a) // 5 + 2))]
        b = np.unique(np.concatenate([kept, new(int(rng.integers(0, len(a) // 6 + 2)))]))
        common = len(np.intersect1d(a, b))
        for similarity in (80, 85):
            if 100 * common >= similarity * (len(a) + len(b) - common) and common < max(len(a), len(b)):
                assert len(np.intersect1d(segment_keys(a, similarity), segment_keys(b, similarity)))


def test_an_index_holds_few_keys_of_a_set():
    rng = np.random.default_rng(2)
    for n in (1, 4, 30, 300, 5000):
        shingles = np.unique(rng.integers(0, 2 ** 64, n, dtype=np.uint64))
        for similarity in (80, 85):
            assert 1 <= len(segment_keys(shingles, similarity)) <= (100 - similarity) * n // 100 + 1


def test_common_shingles_come_last_and_no_link_is_lost():
    rng = np.random.default_rng(3)
    new = lambda n: rng.integers(0, 2 ** 64, n, dtype=np.uint64)
    passage = new(40)
    common = np.sort(passage.astype(np.uint32).view(np.int32))
    for _ in range(300):
        a = np.unique(np.concatenate([passage, new(200)]))
        b = np.unique(np.concatenate([rng.permutation(a)[:220], new(10)]))
        other = np.unique(np.concatenate([passage, new(200)]))
        keys = [segment_keys(s, 80, common) for s in (a, b, other)]
        assert len(np.intersect1d(keys[0], keys[1])) and not len(np.intersect1d(keys[0], keys[2]))


def test_a_passage_in_very_many_documents_links_only_near_copies(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "COMMON_SETS", 5)
    share_package(spark)
    passage = " ".join(f"p{j}" for j in range(30))
    text = lambda i: f"{passage} " + " ".join(f"w{i}x{j}" for j in range(60))
    rows = [(i, text(i)) for i in range(40)] + [(100 + i, text(i) + " end") for i in range(0, 40, 4)]
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in out} == {i: i % 100 for i, _ in rows}


def test_no_documents(no_documents):
    assert near_duplicates(no_documents).count() == 0


def test_near_copies_are_found_whatever_their_doc_ids(spark, documents):
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(200))
    rows = [(1, text(0)), (5, text(0)), (5, text(1)), (3, text(1) + " end"), (None, text(2)), (2, text(2) + " end")]
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r["doc_id"] or 0, r["component_id"]) for r in out)
    assert found == [(0, 2), (1, 1), (2, 2), (3, 3), (5, 1), (5, 3)]


def test_whole_sets_are_not_stored(spark):
    # Made-up texts in pairs of near copies, of 3,000 words each.
    share_package(spark)
    rows = [(2 * i + k, " ".join(f"w{i}x{j}" for j in range(3000)) + " end" * k) for i in range(60) for k in range(2)]
    folder = urlparse(work_root(spark)).path
    size = lambda: sum(p.stat().st_size for p in Path(folder).rglob("*") if p.is_file())
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    before = size()
    groups = {r["doc_id"]: r["component_id"] for r in group_rows(docs, 4, 85).collect()}
    assert groups == {doc: doc - doc % 2 for doc, _ in rows}
    assert size() - before < len(rows) * 3000 * 8


def test_sets_are_made_in_little_memory():
    column = pa.array([" ".join(f"w{i}x{j}" for j in range(300)) for i in range(2000)])
    list(shingle_sets(column, 4))
    tracemalloc.start()
    for _ in shingle_sets(column, 4):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40_000_000
