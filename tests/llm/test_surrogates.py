import re

from lethe.llm.surrogates import SYLLABLES, replace_personal_data

# Made-up people and numbers.
TEXTS = ["mail Bo.42@mail8.example.com or BO.42@MAIL8.EXAMPLE.COM, call +1 (434) 555-2368 or (434) 555-2368.",
         "card 4753 3767 1998 8201 ip 42.144.35.254. ssn 123-45-6789", None, "", "nothing 12 3.4.5 here",
         "Frau Anna Schmidt und Herr Müller; Госпожа Иванова. Mrs. SMITH"]


def test_surrogates_keep_type_form_and_identity(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "x", "y"), (None, TEXTS[1], "x", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, swap string, id string")
    out = replace_personal_data(df, "key").collect()
    assert len(out) == len(rows) and out[0].asDict().keys() == {"doc_id", "text", "swap", "id", "n_entities"}
    text = {r["doc_id"]: r["text"] for r in out}
    a, b, p, q = re.fullmatch(r"mail (\S+) or (\S+), call (\+1 \(\d{3}\) \d{3}-\d{4}) or (\(\d{3}\) \d{3}-\d{4})\.", text[0]).groups()
    assert b == a.upper() and p == f"+1 {q}" and "555-2368" not in p and "bo.42" not in a
    card, ip, ssn = re.fullmatch(r"card (\d{4} \d{4} \d{4} \d{4}) ip ([\d.]+)\. ssn (\d{3}-\d\d-\d{4})", text[1]).groups()
    digits = [int(c) for c in card.replace(" ", "")][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert all(int(x) < 256 for x in ip.split(".")) and ssn != "123-45-6789" and text[None] == text[1]
    assert text[2] is None and text[3] == "" and text[4] == TEXTS[4]
    names = re.fullmatch(r"Frau (\w+a) (\w+a) und Herr (\w+n); Госпожа ([А-я]+а)\. Mrs\. ([A-Z]+A)", text[5])
    assert names and not {"Anna", "Schmidt", "Müller", "Иванова", "SMITH"} & set(names.groups())


def test_distinct_entities_stay_distinct(spark):
    # Short addresses leave few free surrogates, so many draws collide at first.
    texts = [(i, f"{chr(97 + i)}@b.co {i}@b.co") for i in range(9)]
    out = replace_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), "key").collect()
    found = [m for r in out for m in r["text"].split()]
    assert len(set(found)) == 18 and not set(found) & {m for _, t in texts for m in t.split()}


def test_more_names_than_short_surrogates(spark, monkeypatch):
    monkeypatch.setitem(SYLLABLES, "latin", ["ba", "do"])  # eight names of three syllables
    names = [f"Q{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60)]
    df = spark.createDataFrame([(i, f"Mr {n}") for i, n in enumerate(names)], "doc_id long, text string")
    out = {r["text"] for r in replace_personal_data(df, "key").collect()}
    assert len(out) == 60 and not out & {f"Mr {n}" for n in names}


def test_a_person_keeps_one_name_within_a_text(spark):
    # Made-up people.
    rows = [(None, "Mr John Smith came. Smith's dog, SMITH and John met Mr Smith and Paris."), (None, "Smith and John stay, Mrs Jones.")]
    first, second = (r["text"] for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key")
                     .orderBy("n_entities", ascending=False).collect())
    john, smith = re.match(r"Mr (\w+) (\w+) came", first).groups()
    assert first == f"Mr {john} {smith} came. {smith}'s dog, {smith.upper()} and {john} met Mr {smith} and Paris."
    assert len({john, smith, "John", "Smith"}) == 4
    assert second.startswith("Smith and John stay, Mrs ") and "Jones" not in second


def test_names_without_a_title_and_two_genders(spark):
    # Made-up people.
    texts = ["Mr Smith met Mrs Smith.", "My name is John Miller.", "Dr. Anna Jones left", "so Sarah Brown-Lee said", "Herr Dr. Weber kam",
             "Dr Paul Jones", "Paris Match and The River"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in replace_personal_data(df, "key").collect()}
    he, she = re.fullmatch(r"Mr (\w+n) met Mrs (\w+na)\.", out[0]).groups()
    assert she == he + "a" and "Smith" not in out[0]
    assert re.fullmatch(r"My name is \w+n \w+n\.", out[1]) and not re.search("John|Miller", out[1])
    jones = re.fullmatch(r"Dr\. \w+na (\w+n)a left", out[2])[1]
    assert re.fullmatch(r"so \w+na \w+na said", out[3]) and re.fullmatch(r"Herr Dr\. (?!Weber)\w+n kam", out[4])
    assert out[5].endswith(f" {jones}") and out[6] == texts[6]


def test_short_addresses_never_run_out(spark):
    # Made-up addresses, all of this form that exist, so none of the same length is free.
    letters = [chr(97 + i) for i in range(26)]
    texts = [(i, " ".join(f"{a}@{b}.co" for b in letters)) for i, a in enumerate(letters)]
    out = replace_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), "key").collect()
    found = [m for r in out for m in r["text"].split()]
    assert len(set(found)) == 676 and not set(found) & {m for _, t in texts for m in t.split()}


def test_no_documents(no_documents):
    assert replace_personal_data(no_documents, "key").count() == 0
