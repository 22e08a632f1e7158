import hashlib
import random
import re

from lethe.llm.secret_scan import find_secrets
from lethe.llm.tables import share_package

# Made-up credentials, drawn at random for the test.
rng = random.Random(4)
draw = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
B64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
TEXTS = [
    f'é password = "{draw(B64, 20)}" and TOKEN:short api_key={draw(B64, 30)}', f"AKIA{draw('ABCDEFGH2345', 16)} AKIASHORT",
    f"hex {draw('0123456789abcdef', 40)}Z and deadbeef", f"loose {draw(B64, 48)} string", None, "",
    "a_very_long_identifier_name_with_2_digits_in_it zzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzz1zzzzzzzzzzzzzzzzzzz",
    "token=token=abcdefghijklmnop ſecret=abcdefghijklmnop", "plain prose only",
]
PATTERNS = (
    ("assign", re.compile(r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16))


def test_known_forms_stay_and_random_strings_are_added(spark):
    share_package(spark)
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in find_secrets(df).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        base = [(m.start(), k, m.end(), name) for k, (name, p, group, least) in enumerate(PATTERNS)
                for m in p.finditer(text or "") if len(m[group]) >= least]
        written = [f"{name}:{a}:{b}" for a, _, b, name in sorted(base)]
        assert rows[i]["base_sha256"] == hashlib.sha256(",".join(written).encode()).hexdigest()
        spans = rows[i]["spans"].split(",")
        assert [s for s in spans if s and not s.startswith("random")] == written
        assert (rows[i]["n_assign"], rows[i]["n_access"], rows[i]["n_hex"]) == tuple(
            sum(b[3] == name for b in base) for name, *_ in PATTERNS)
    assert rows[3]["spans"] == "random:6:54"
    assert rows[6]["spans"] == "" and rows[8]["spans"] == ""


def test_random_strings_in_paths_are_found(spark):
    share_package(spark)
    key, other = draw(B64, 40), draw(B64, 40)
    texts = [f"see /v1/my-app/hooks/{key} now", f"a_b+{other}/my-app", "/usr/share/my-app_2/some/long/path-to/a/file"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r["spans"] for r in find_secrets(df).collect()}
    assert rows == {0: "random:21:61", 1: "random:4:44", 2: ""}


WORDS = """account action active address array balance batch before border branch bridge buffer button cache
camera cancel center change channel check client cloud column config connect content copy country create current
customer data default delete device display document driver editor element email engine error event export factor
family field file filter folder format forward garden global group handler header height history house image import
index input invoice item label language layer level library list local manager market member memory message method
model module monitor network number object option order output owner package page panel parent partner pattern
payment people person picture player policy position price process product profile project query random record
region remote report request response result river road sample school screen search season section server service
session signal simple source status storage stream string student summer support switch system table target task
template thread ticket time title total track update user value vector version view visitor water weather window
winter worker yellow""".split()


def test_few_reports_are_false(spark):
    share_package(spark)
    own, names = random.Random(8), []
    while len(names) < 8000:
        words = own.choices(WORDS, k=own.randint(3, 7))
        style = own.randrange(4)
        name = ("".join(w.title() for w in words) if style == 0 else "_".join(words).upper() if style == 1
                else "-".join(words) if style == 2 else "".join(words)) + str(own.randrange(1000))
        if len(name) >= 24:
            names.append(name)
    keys = ["".join(own.choices(B64, k=40)) for _ in range(80)]
    df = spark.createDataFrame(list(enumerate(names + keys)), "doc_id long, text string")
    found = {r["doc_id"] for r in find_secrets(df).collect() if r["spans"]}
    true = sum(i >= len(names) for i in found)
    assert true >= 0.9 * len(keys) and len(found) - true <= 0.01 * len(found)


def test_no_documents(no_documents):
    assert find_secrets(no_documents).count() == 0
