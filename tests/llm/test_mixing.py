import re
from fractions import Fraction

from lethe.llm.mixing import mix_sources, source_targets


def test_targets_share_the_excess_by_weight():
    assert source_targets([100, 100, 100]) == [200, Fraction(250, 3), Fraction(500, 3)]
    assert source_targets([10, 1000, 0, 10]) == [20, 1490, 0, 20]
    assert source_targets([]) == []


def test_sources_come_near_their_targets(spark, documents):
    more = spark.range(3000).selectExpr("id + 1000 AS doc_id", "repeat('w ', cast(id % 40 + 1 AS int)) AS text",
                                        "CASE WHEN id % 3 = 0 THEN 's0' WHEN id % 7 = 0 THEN NULL ELSE 's2' END AS source")
    docs = documents.select("doc_id", "text", "source").unionByName(more)
    texts = {r["doc_id"]: r for r in docs.collect()}
    rows = mix_sources(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    sizes, taken, target, largest = {}, {}, {}, {}
    for r in rows:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]]["text"] or ""))
        source = texts[r["doc_id"]]["source"]
        assert r["size"] == size and r["taken"] in (0, size, 2 * size)
        sizes[source] = sizes.get(source, 0) + size
        taken[source] = taken.get(source, 0) + r["taken"]
        largest[source] = max(largest.get(source, 0), size)
        target[source] = r["target"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    assert [target[s] for s in order] == [float(t) for t in source_targets([sizes[s] for s in order])]
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in sizes)
    assert {tuple(r) for r in mix_sources(docs.repartition(5)).collect()} == {tuple(r) for r in rows}


def test_no_documents(no_documents):
    assert mix_sources(no_documents).count() == 0
