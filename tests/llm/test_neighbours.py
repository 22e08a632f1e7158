import numpy as np

from lethe.llm.neighbours import nearest_neighbours
from lethe.llm.tables import share_package

SCHEMA = "vec_id long, embedding array<float>, rank int"


def exact(rows, query_ids, k):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    return {q: sorted(((-float((v * good[q]).sum()), i) for i, v in good.items() if i != q and len(v) == len(good[q])))[:k]
            for q in query_ids if q in good}


def test_recall_ties_and_unusable_vectors(spark):
    share_package(spark)
    rng = np.random.default_rng(3)
    rows = [(i, [float(np.float32(x)) for x in rng.standard_normal(16) * (1 + i % 3)]) for i in range(900)]
    rows[50] = (50, rows[40][1])  # a tie
    rows += [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16),
             (904, [float("inf")] * 16), (905, []), (906, [1.0, 2.0])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], SCHEMA)
    found = nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 20).collect()
    want = exact(rows, range(0, 920, 20), 20)
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    assert set(got) == set(want)
    hits = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want)
    assert hits >= 0.9 * 20 * len(want)
    for q, rows_ in got.items():
        assert rows_ == sorted(rows_) and len(rows_) == 20 and q not in {i for _, i in rows_}


def test_few_or_no_vectors(spark):
    share_package(spark)
    df = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [0.5, 1.0], 1), (1, [0.5, 1.0], 1)], SCHEMA)
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in nearest_neighbours(df, df.filter("vec_id = 0"), 5).collect()] == [(0, 1, 1, 0.5)]
    assert nearest_neighbours(df.filter("false"), df, 5).count() == 0
