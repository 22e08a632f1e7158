"""Secret scans: known forms, and random-looking strings by a battery of tests.

A string drawn at random in some encoding uses its alphabet evenly, changes
between the lower and upper half of the alphabet as often as chance has it, and
shows no correlation between neighbours.  Strings that fail these tests are not
random.  Short identifiers made of words may pass them by luck, so what passes is
also weighed against ordinary identifiers: how much likelier is the string as a
random one than as words, written with the letter pairs of the corpus?  This ratio
grows with the length.  Over all strings of similar length it bounds the share of
false reports by the procedure of Benjamini and Hochberg for such ratios
(e-values), however the strings depend on each other.
"""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm import text as T
from lethe.llm.tokens import slices, texts
from lethe.session import checkpoint

RATE = 0.01      # false-discovery rate among reported strings
LEVEL = 0.01     # of random strings, so many may fail the battery
SHORTEST = 24    # characters a string needs for the tests
BINS = 200       # the highest power of e that ratios are told apart by
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_LONG = re.compile(r"[A-Za-z0-9+/_-]{%d,}" % SHORTEST)
_KEYWORD = re.compile(r"(?ai:passw|secret|token|api_?key)")
ENCODINGS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
_CODES = {name: {c: i for i, c in enumerate(alphabet)} for name, alphabet in ENCODINGS.items()}


def infer_encoding(value: str) -> str | None:
    """The smallest alphabet that holds the string, if it also has digits and letters."""
    letters = set(value)
    if not any(c.isdigit() for c in letters) or not any(c.isalpha() for c in letters):
        return None
    return next((name for name, codes in _CODES.items() if letters <= codes.keys()), None)


def encoded_parts(value: str, start: int = 0, separators: str = "/+") -> list[tuple[int, str, str]]:
    """(start, string, encoding) of what the tests apply to in a run of characters.

    No alphabet has a slash or plus along with a hyphen or underscore.  A run with
    both, such as a path, is taken apart at slashes, and where that is not enough
    at plus signs.
    """
    encoding = infer_encoding(value)
    if len(value) < SHORTEST or not (encoding or separators):
        return []
    if encoding:
        return [(start, value, encoding)]
    out = []
    for part in value.split(separators[0]):
        out += encoded_parts(part, start, separators[1:])
        start += len(part) + 1
    return out


def _upper_tail(z: float) -> float:
    return max(0.5 * math.erfc(z / math.sqrt(2)), 1e-300)


def randomness(value: str, encoding: str) -> float:
    """The natural logarithm of the battery's combined p-value for a random string."""
    codes, k = _CODES[encoding], len(ENCODINGS[encoding])
    x = np.array([codes[c] for c in value])
    n = len(x)
    # Evenness over up to 16 equal parts of the alphabet; normal by Wilson and Hilferty.
    parts = min(k, 16)
    share = np.bincount(np.arange(k) * parts // k, minlength=parts) / k
    seen = np.bincount(x * parts // k, minlength=parts)
    chi, free = float(((seen - n * share) ** 2 / (n * share)).sum()), parts - 1
    even = _upper_tail(((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)))
    # Runs above and below the middle of the alphabet.
    high = x >= k / 2
    a, b = int(high.sum()), int(n - high.sum())
    if a and b:
        runs, mean = 1 + int((high[1:] != high[:-1]).sum()), 1 + 2 * a * b / n
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        turns = min(1.0, 2 * _upper_tail(abs(runs - mean) / spread))
    else:
        turns = 2.0 ** (1 - n)
    # Correlation of neighbours.
    y = x - x.mean()
    total = float((y * y).sum())
    serial = min(1.0, 2 * _upper_tail(abs((y[1:] * y[:-1]).sum() / total + 1 / n) * math.sqrt(n))) if total else 1e-300
    # Fisher's combination: chi-squared with six degrees of freedom.
    half = -(math.log(even) + math.log(turns) + math.log(serial))
    return -half + math.log1p(half + half * half / 2)


def count_letters(docs: DataFrame) -> np.ndarray:
    """How often each letter (column) follows each other one, or starts a word (last
    row), in words of ASCII letters without a digit beside them; letter case aside."""

    def count(batches):
        for batch in batches:
            for chunk in T.chunks(batch.column("text")):
                data = np.insert(T.LOWER[chunk.data], chunk.offsets, 32)
                letter = (data >= 97) & (data <= 122)
                edge = np.flatnonzero(letter[1:] != letter[:-1])
                first, last = edge[::2] + 1, edge[1::2] + 1
                digit = (data >= 48) & (data <= 57)
                plain = ~digit[first - 1] & ~digit[last]
                inside = np.zeros(len(data), np.int8)
                inside[first[plain]], inside[last[plain]] = 1, -1
                at = np.flatnonzero(np.cumsum(inside, dtype=np.int8))
                before = np.where(letter[at - 1], data[at - 1].astype(np.int64) - 97, 26)
                n = np.bincount(before * 26 + data[at] - 97, minlength=27 * 26)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n)], names=["pair", "n"])

    pairs = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = np.zeros(27 * 26)
    for row in pairs.collect():  # one row for each pair of letters
        counts[row["pair"]] = row["n"]
    return counts.reshape(27, 26)


def letter_model(counts: np.ndarray) -> np.ndarray:
    """Natural logarithms of each letter's chance after another; what was hardly
    seen leans on how frequent the letter is."""
    single = (counts.sum(axis=0) + 1) / (counts.sum() + 26)
    return np.log((counts + 26 * single) / (counts.sum(axis=1, keepdims=True) + 26))


def evidence(value: str, encoding: str, letters: np.ndarray) -> float:
    """The natural logarithm of how much likelier ``value`` is at random than as words.

    Words keep to lower case, upper case, digits or joining signs for as long as
    the string itself does on average; a capital after a small letter starts one.
    """
    x = np.frombuffer(value.encode(), np.uint8).astype(np.int64)
    kind = np.select([x >= 97, (x >= 65) & (x <= 90), (x >= 48) & (x <= 57)], [0, 1, 2], 3)
    changes = int((kind[1:] != kind[:-1]).sum())
    stays = len(x) - 1 - changes
    ordinary = (math.lgamma(changes + 1) + math.lgamma(stays + 1) - math.lgamma(len(x) + 1)
                - changes * math.log(3) - math.log(4))
    ordinary -= int((kind == 2).sum()) * math.log(10) + int((kind == 3).sum()) * math.log(4)
    at = np.flatnonzero(kind < 2)
    letter, before = (x[at] | 32) - 97, np.maximum(at - 1, 0)
    joined = (at > 0) & (kind[before] < 2) & ~((kind[before] == 0) & (kind[at] == 1))
    ordinary += float(letters[np.where(joined, (x[before] | 32) - 97, 26), letter].sum())
    return -len(x) * math.log(len(ENCODINGS[encoding])) - math.log(len(ENCODINGS)) - ordinary


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Known forms: assignments to a secret's name, access key ids, long hexadecimal runs."""
    found = []
    if _KEYWORD.search(text):
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _write(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _length_band(n: int) -> int:
    return n.bit_length()


def scan_documents(docs: DataFrame, letters: np.ndarray) -> DataFrame:
    """Known forms per row, and every further string that the tests apply to, with
    its evidence; that is 0 if the battery finds the string not random."""

    def scan(batches):
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc, text in zip(part.column("doc_id").to_pylist(), texts(part)):
                    base = base_spans(text)
                    strings = []
                    for m in _LONG.finditer(text):
                        for start, value, encoding in encoded_parts(m[0], m.start()):
                            end = start + len(value)
                            if not any(s < end and start < e for s, e, _ in base):
                                random = randomness(value, encoding) >= math.log(LEVEL)
                                weight = math.floor(evidence(value, encoding, letters)) if random else 0
                                strings.append({"start": start, "end": end, "band": _length_band(len(value)),
                                                "evidence": min(max(weight, 0), BINS)})
                    kinds = [s[2] for s in base]
                    written = _write(base)
                    rows.append({"doc_id": doc, **{f"n_{k}": kinds.count(k) for k in KINDS[:3]},
                                 "base": written, "strings": strings,
                                 "base_sha256": hashlib.sha256(written.encode()).hexdigest()})
                yield pa.RecordBatch.from_pylist(rows, _SCANNED)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base string, base_sha256 string, "
              "strings array<struct<start: long, end: long, band: int, evidence: int>>")


_SCANNED = pa.schema([
    ("doc_id", pa.int64()), ("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()),
    ("base", pa.string()), ("base_sha256", pa.string()),
    ("strings", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                    ("band", pa.int32()), ("evidence", pa.int32())])))])


def report_limits(counts: dict[tuple[int, int], int], rate: float = RATE) -> dict[int, int]:
    """Per band of lengths, the least evidence at which strings are reported: with k
    strings at or above it of m in all, a ratio of at least m / (k * rate)."""
    limits = {}
    for band in {b for b, _ in counts}:
        bins = sorted(((weight, n) for (b, weight), n in counts.items() if b == band), reverse=True)
        total, above = sum(n for _, n in bins), 0
        limits[band] = BINS + 1
        for weight, n in bins:
            above += n
            if weight >= math.log(total / (above * rate)):
                limits[band] = weight
    return limits


def find_secrets(docs: DataFrame, rate: float = RATE) -> DataFrame:
    """Per row: doc_id, how many spans of each known form, a digest of them, and
    all spans as ``kind:start:end``, comma-joined by start.

    Positions count code points, ends exclusive.  Kind ``random`` is what the
    test battery adds.  A null or empty text has no spans; rows that repeat are
    scanned alike; an empty table gives an empty result.
    """
    scanned = checkpoint(scan_documents(docs, letter_model(count_letters(docs))))
    # At most BINS + 1 rows for each power of two that a string's length can reach.
    counts = {(r["band"], r["evidence"]): r["count"] for r in
              scanned.select(F.explode("strings").alias("s")).groupBy("s.band", "s.evidence").count().collect()}
    limits = report_limits(counts, rate)
    known = F.transform(F.filter(F.split("base", ","), lambda s: s != ""),
                        lambda s: F.struct(F.split(s, ":")[1].cast("long").alias("start"), s.alias("span")))

    def random_span(s):
        ok = F.lit(False)
        for band, limit in sorted(limits.items()):
            ok = ok | ((s["band"] == band) & (s["evidence"] >= limit))
        return ok

    extra = F.transform(F.filter("strings", random_span), lambda s: F.struct(
        s["start"].alias("start"),
        F.concat_ws(":", F.lit("random"), s["start"].cast("string"), s["end"].cast("string")).alias("span")))
    # Extra spans overlap no known one, so only known spans can share a start, in their order.
    order = F.when(F.size(extra) == 0, known).otherwise(
        F.array_sort(F.concat(known, extra), lambda a, b: (a["start"] - b["start"]).cast("int")))
    return scanned.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256",
                          F.array_join(F.transform(order, lambda s: s["span"]), ",").alias("spans"))
