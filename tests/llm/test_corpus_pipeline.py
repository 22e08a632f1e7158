from corpus_pipeline import STAGES, keep_one_of_each_group, mix_sources, run
from lethe.llm.tables import read_table


def test_stages_keep_the_columns_of_documents(spark, sf0001):
    docs = first = read_table(spark, sf0001, "documents")
    counts = [docs.count()]
    for name, stage in STAGES[:4]:
        docs = stage(spark, docs, sf0001)
        assert docs.dtypes == first.dtypes, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0


def test_sequences_fit(spark, sf0001):
    rows = run(spark, sf0001).groupBy("sequence_id").agg({"length": "sum", "offset": "max"}).collect()
    assert rows and all(r["sum(length)"] <= 2048 for r in rows)


def test_odd_documents_pass_all_stages(spark, documents):
    docs = documents.selectExpr("doc_id", "text", "'en' AS lang", "source", "cast(1 AS long) AS n_chars")
    for _, stage in STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() > 0
    docs = documents.filter("false").selectExpr("doc_id", "text", "'en' AS lang", "source", "cast(1 AS long) AS n_chars")
    for _, stage in STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0


def test_rows_without_a_doc_id_of_their_own_are_told_apart(spark, documents):
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(30))
    ids = [None, None, 7, 7, 7, 8]
    rows = [(d, text(i), "en", "s", 1) for i, d in enumerate(ids)] + [(7, text(2), "en", "s", 1), (None, text(5), "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    one = keep_one_of_each_group(spark, docs, "")
    assert sorted((r["text"], r["doc_id"]) for r in one.collect()) == sorted((text(i), d) for i, d in enumerate(ids))
    mixed = [r["text"] for r in mix_sources(spark, one, "").collect()]
    assert set(mixed) == {text(i) for i in range(6)} and len(mixed) == 9  # one and a half times all words
