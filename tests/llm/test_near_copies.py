"""Near copies by min-max hashing against all pairs.  Texts are made up for the tests."""

import random

import numpy as np
import pytest

from lethe.llm.near_copies import BANDS, bands, near_copies, signatures
from lethe.llm.tables import share_package

from test_shingle_join import components


def test_signatures_estimate_the_similarity():
    rng = np.random.default_rng(2)
    for share in (0.3, 0.85):
        common = rng.integers(0, 2 ** 64, int(2000 * share), dtype=np.uint64)
        rest = rng.integers(0, 2 ** 64, 2000 - len(common), dtype=np.uint64)
        x, y = signatures([np.append(common, rest[::2]), np.append(common, rest[1::2])])
        assert abs((x == y).mean() - share) < 0.2


def test_half_of_the_bands_of_near_copies_are_equal():
    rng = np.random.default_rng(4)
    equal = []
    for size in (20, 100, 900):
        for _ in range(60):
            union = rng.integers(0, 2 ** 64, size, dtype=np.uint64)
            apart = size * 15 // 100
            x, y = bands(signatures([union[apart:], union]))
            equal.append((x == y).sum())
    assert min(equal) > 0 and 0.45 < np.mean(equal) / BANDS < 0.6


@pytest.mark.parametrize("size,similarity", [(5, 85), (4, 80)])
def test_links_match_all_pairs(spark, documents, size, similarity):
    rng = random.Random(size)
    texts = [(r["doc_id"], r["text"]) for r in documents.collect()]
    for group in range(25):
        words = [f"g{group}w{rng.randrange(60)}" for _ in range(rng.choice([6, 12, 25, 80, 300]))]
        for _ in range(rng.randrange(1, 9)):
            texts.append((1000 + len(texts), " ".join(words)))
            words = list(words)
            for _ in range(rng.randrange(0, 2 + len(words) // 40)):  # a chain of small edits
                words[rng.randrange(len(words))] = f"e{rng.randrange(999)}"
    df = spark.createDataFrame(texts, "doc_id long, text string")
    got = near_copies(df, size, similarity).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == components(texts, size, similarity)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got) and len(got) == len(texts)


def test_missing_and_repeated_ids(spark):
    share_package(spark)
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(200))
    rows = [(1, text(0)), (5, text(0)), (5, text(1)), (3, text(1) + " end"), (None, text(2)), (2, text(2) + " end"),
            (None, text(3)), (None, None), (7, "")]
    out = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in out)
    assert found == [(0, 0, True), (0, 0, True), (0, 2, False), (1, 1, True), (2, 2, True), (3, 3, True),
                     (5, 1, False), (5, 3, False), (7, 7, True)]


def test_no_documents(no_documents):
    assert near_copies(no_documents).count() == 0
