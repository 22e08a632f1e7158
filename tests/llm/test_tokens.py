import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lethe.llm import tokens
from lethe.llm.packing import best_fit, configurations, pack_pieces, token_pieces
from lethe.llm.tables import share_package
from lethe.llm.token_files import pack, read_segments, token_file_digest, unpack, write_token_files
from lethe.llm.tokens import Encoder, encoder
from lethe.session import new_work_dir

NAMES = ("byte_bpe_50k.json", "word_bpe_49k.json")
WORD_PARTS = [a + b for a in "bcdfghklmnprstvw" for b in "aeiouyq"]
BITS = "ab'sé ² 3\n\t.,!_- Σς<|endoftext|>llİI\u0307\u0301"


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=BITS, max_size=40) | st.text(max_size=20), st.sampled_from(NAMES))
def test_pieces_give_the_ids_of_the_whole_text(vocabulary, text, name):
    want = encoder(vocabulary(name)).tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder(vocabulary(name)).encode([text])[0], "<u4").tolist() == want


@pytest.mark.parametrize("name", NAMES)
def test_texts_encoded_together_keep_their_own_ids(vocabulary, name):
    # Made-up texts with zero characters and spaces in odd places.
    some = ["a \0b", "", "plain words, here", " ", "two  spaces \0 c", "\0", "x \n y", "line\nline plain", " a "]
    known = encoder(vocabulary(name))
    want = [known.tokenizer.encode(text, add_special_tokens=False).ids for text in some]
    for _ in range(2):  # with new pieces, then with known ones
        assert [np.frombuffer(one, "<u4").tolist() for one in known.encode(some)] == want


def test_many_pieces_are_encoded_once(vocabulary, monkeypatch):
    # Made-up words, more than a large text collection's common ones.
    known = Encoder(vocabulary(NAMES[0]))
    parts = [" ".join(f"{chr(97 + i % 26)}{a}{b}" for a in WORD_PARTS for b in WORD_PARTS) for i in range(26)]
    first = known.encode(parts)
    monkeypatch.setattr(known, "_learn", lambda pieces: pytest.fail(f"{len(pieces)} pieces encoded again"))
    assert known.encode(parts) == first


def test_forgotten_pieces_keep_their_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_PIECES", 20)
    known = Encoder(vocabulary(NAMES[1]))
    for i in range(30):
        text = " ".join(f"word, Number{'abcdefg'[j % 7] * (j // 7 + 1)}. {'x' * 600}{j}" for j in range(i, i + 9))
        want = known.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(known.encode([text])[0], "<u4").tolist() == want


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 70000), st.integers(0, 2 ** 64 - 1)), max_size=3000))
def test_packed_words_round_trip(values):
    values = np.array(values, np.uint64)
    words, blocks = pack(values)
    assert (unpack(words, blocks, len(values)) == values).all()


def expected(documents, path):
    tokenizer = Tokenizer.from_file(path)
    return {r["doc_id"]: np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4")
            for r in documents.collect()}


def test_token_files_hold_all_ids_in_order(spark, documents, vocabulary):
    path = vocabulary(NAMES[0])
    want, target = expected(documents, path), new_work_dir(spark, "ids")
    write_token_files(documents.repartition(3), target, path)
    start, rows = 0, {r["doc_id"]: r for r in token_file_digest(spark, target).collect()}
    assert set(rows) == set(want)
    for doc in sorted(want):
        assert tuple(rows[doc])[1:] == (start, len(want[doc]), zlib.crc32(want[doc].tobytes()))
        start += len(want[doc])
    stored = spark.read.parquet(target).orderBy("file", "segment").collect()
    assert (np.concatenate([read_segments(r.asDict())[2] for r in stored]) == np.concatenate([want[d] for d in sorted(want)])).all()


def test_missing_and_very_large_ids_come_back_unchanged(spark, vocabulary):
    share_package(spark)
    ids = [None, 9007199254740993, -4, None, 7, 7, 2 ** 63 - 1]
    target = new_work_dir(spark, "ids")
    rows = [(doc, f"text {i}") for i, doc in enumerate(ids)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), target, vocabulary(NAMES[0]))
    out = token_file_digest(spark, target).orderBy("start").collect()
    assert [r["doc_id"] for r in out] == [None, None, -4, 7, 7, 9007199254740993, 2 ** 63 - 1]


def test_no_token_files(spark, no_documents, vocabulary):
    target = new_work_dir(spark, "ids")
    write_token_files(no_documents, target, vocabulary(NAMES[0]))
    assert token_file_digest(spark, target).count() == 0


def test_packed_pieces_cover_documents_without_gaps(spark, documents, vocabulary):
    path = vocabulary(NAMES[1])
    want = expected(documents, path)
    rows = pack_pieces(token_pieces(documents, path, 128), 128).collect()
    sequences = {}
    for r in rows:
        ids = want[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["start"] == r["piece"] * 128 and len(ids) == r["length"] and r["ids_crc32"] == zlib.crc32(ids.tobytes())
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in rows) == sum(map(len, want.values()))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128
    assert len(sequences) <= -(-sum(map(len, want.values())) // 128) + 2


def test_no_pieces(no_documents, vocabulary):
    assert pack_pieces(token_pieces(no_documents, vocabulary(NAMES[1]))).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plans_use_every_piece_once_and_fit(seed):
    rng = np.random.default_rng(seed)
    sizes = {int(s): int(n) for s, n in zip(rng.integers(20, 101, 30), rng.integers(1, 50, 30))}
    used = {}
    for times, chosen in configurations(sizes, 100):
        assert sum(chosen) <= 100
        for size in chosen:
            used[size] = used.get(size, 0) + times
    assert used == sizes
    small, gaps = {5: 40, 7: 300, 1: 9}, {3: 4, 12: 20, 30: 1}
    room, count = {}, {}
    for length, rank, n, gap, first in best_fit(small, gaps, 100):
        count[length] = count.get(length, 0) + n
        for i in range(first, first + n):
            room[gap, i] = room.get((gap, i), min(gap, 100)) - length
            assert room[gap, i] >= 0 and (gap == 101 or i < gaps[gap])
    assert count == small
