import re
from collections import Counter

from lethe.llm.line_quality import clean_documents, judge_documents
from lethe.llm.tables import share_package

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    cover = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines, seen, repeated = [x for x in text.split("\n") if WORD.search(x)], set(), 0
    for line in lines:
        repeated += line in seen
        seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(cover))


def test_counts_match_plain_python(documents):
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    rows = judge_documents(documents).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = counts(texts[r["doc_id"]])
        assert tuple(r)[1:6] == want, texts[r["doc_id"]][:50]
        assert r["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r["kept"] == (not r["base_failed"])


def test_documents_of_host_furniture_are_rejected(spark):
    share_package(spark)
    menu = "Home  About us Contact 12 Imprint all pages of this site in one long menu line"
    rows = [(i, f"{menu.replace('12', str(i))}\nown text " + " ".join(chr(97 + i % 26) * (i // 26 + 1) + chr(97 + j % 26) * 3 + str(j) for j in range(40)), "h") for i in range(60)]
    rows += [(100, f"{menu}\nsee more", "h"), (101, f"{menu}\nsee more", "other"), (102, f"{menu}\nsee more", None)]
    copies = " ".join(f"copied{j}" for j in range(50))
    rows += [(200 + i, copies, "h") for i in range(80)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r["doc_id"] for r in judge_documents(df).filter("NOT kept").collect()} == {100}


def test_pages_that_share_most_lines_count_one_by_one(spark):
    share_package(spark)
    word = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    menu = "\n".join(f"menu entry {word(i)} leads on" for i in range(20))
    rows = [(i, f"{menu}\nown {word(i)}", "h") for i in range(100)]
    rows += [(1000 + i, " ".join(f"{word(i)}x{word(j)}" for j in range(20)), "h") for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r["doc_id"] for r in judge_documents(df).filter("NOT kept").collect()} == set(range(100))


def test_lines_of_host_furniture_are_removed(spark):
    share_package(spark)
    own = lambda i: " ".join(chr(97 + i % 26) * (i // 26 + 1) + chr(97 + j) * 3 for j in range(20))
    rows = [(None, f"Home {i} About\n\n{own(i)}\nHOME 7 about\n \nlast {own(i)[::-1]}\nAll rights kept\n", "h", i) for i in range(60)]
    rows += [(None, f"Home 1 About\n{own(3)}", "other", 60), (None, None, "h", 61)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, part int")
    out = {r["part"]: r["text"] for r in clean_documents(df).collect()}
    assert out == {**{i: f"\n{own(i)}\n \nlast {own(i)[::-1]}\n" for i in range(60)}, 60: rows[60][1], 61: None}


def test_no_documents(no_documents):
    assert judge_documents(no_documents).count() == 0
