"""Secrets in texts: known forms, and strings too random to be words.

Strings of letters and digits that look like an encoding (hexadecimal, base 32, 36
or 64) take three tests of randomness: whether they use the alphabet evenly, whether
they switch between its halves as often as chance would, and whether neighbours
are uncorrelated.  The three combine into one p-value, which is evenly spread for
random strings and near zero for others.

Short strings pass by luck more often than long ones.  So for each encoding and
length the p-values of the whole corpus show how many passing strings are not
random, and the least p-value is set where those stay under a given share.  A
string counts once there, however many copies of its document the corpus has.
"""

from __future__ import annotations

import math
import re
import string

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.session import write_and_read

KINDS = ("assign", "access", "hex", "random")
# Known forms: the pattern, the group whose length counts, and the least length.
FORMS = (
    (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                r"""([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 12),
    (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    (re.compile("[0-9a-f]+"), 0, 16),
)
ENCODINGS = {
    "hex": string.digits + "abcdef", "HEX": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase, "BASE36": string.digits + string.ascii_uppercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}
PLACES = {name: {c: i for i, c in enumerate(letters)} for name, letters in ENCODINGS.items()}
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
P_STEPS = 20


def infer_encoding(token: str) -> str | None:
    """The narrowest encoding with all characters of ``token``; none for words and numbers."""
    used = set(token)
    if not used & set(string.digits) or not used & set(string.ascii_letters):
        return None
    return next((name for name, places in PLACES.items() if used <= places.keys()), None)


def _upper_tail(x: float, df: int) -> float:
    """P(chi-squared with ``df`` degrees of freedom > x), by the cube-root approximation."""
    z = ((x / df) ** (1 / 3) - (1 - 2 / (9 * df))) / math.sqrt(2 / (9 * df))
    return 0.5 * math.erfc(z / math.sqrt(2))


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(token: str, encoding: str) -> float:
    """The p-value of ``token`` as a random string in ``encoding``."""
    places, n, size = [PLACES[encoding][c] for c in token], len(token), len(ENCODINGS[encoding])
    # Even use of the alphabet, cut into stretches that expect five characters each.
    cells = min(size, max(2, n // 5))
    counts, widths = [0] * cells, [0] * cells
    for p in places:
        counts[p * cells // size] += 1
    for p in range(size):
        widths[p * cells // size] += 1
    even = _upper_tail(sum((c - n * w / size) ** 2 / (n * w / size) for c, w in zip(counts, widths)), cells - 1)
    # Runs in one half of the alphabet.
    high = [2 * p >= size for p in places]
    a = sum(high)
    b = n - a
    runs = 0.0
    if a and b:
        mean = 1 + 2 * a * b / n
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        runs = _two_sided((1 + sum(x != y for x, y in zip(high, high[1:])) - mean) / spread)
    # Correlation of neighbours.
    middle = sum(places) / n
    around = [p - middle for p in places]
    power = sum(x * x for x in around)
    serial = _two_sided(sum(x * y for x, y in zip(around, around[1:])) / power * math.sqrt(n)) if power else 0.0
    return _upper_tail(-2 * sum(math.log(max(p, 1e-300)) for p in (even, runs, serial)), 6)


def scan(text: str | None) -> list[tuple[int, int, int, str | None, float, int | None]]:
    """(start, number of the kind, end, class, p-value, hash) of every span; class, p-value
    and hash for random strings only, which never overlap a known form."""
    text, found = text or "", []
    for kind, (pattern, group, least) in enumerate(FORMS):
        found += [(m.start(), kind, m.end(), None, 1.0, None) for m in pattern.finditer(text)
                  if m.end(group) - m.start(group) >= least]
    known = sorted(found)
    for m in CANDIDATE.finditer(text):
        encoding = infer_encoding(m[0])
        if encoding and not any(a < m.end() and m.start() < b for a, _, b, *_ in known):
            length = min(len(m[0]) // 8, 8) * 8
            found.append((m.start(), 3, m.end(), f"{encoding} {length}", randomness(m[0], encoding),
                          xxhash.xxh64_intdigest(m[0]) - (1 << 63)))
    return sorted(found, key=lambda x: x[:3])


def _spans(text: Column) -> Column:
    kind = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()),
                      ("class", pa.string()), ("p", pa.float64()), ("hash", pa.int64())])

    @F.arrow_udf("array<struct<start: int, kind: int, end: int, class: string, p: double, hash: bigint>>")
    def found(texts: pa.Array) -> pa.Array:
        names = kind.names
        return pa.array([[dict(zip(names, s)) for s in scan(t)] for t in texts.to_pylist()], pa.list_(kind))

    return found(text)


def least_p_values(found: DataFrame, max_false: float) -> dict[str, float]:
    """For each class of distinct strings, the least p-value at which they count as random.

    Random strings spread evenly over the p-values, so those above one half, times two,
    count them all.  What a limit lets through beyond its part of them is false.
    """
    step = F.least(F.floor(F.col("s.p") * P_STEPS), F.lit(P_STEPS - 1)).cast("int")
    rows = (found.select(F.explode("found").alias("s")).where("s.class is not null")
            .select(F.col("s.class").alias("class"), step.alias("step"), "s.hash").distinct()
            .groupBy("class", "step").count().collect())
    counts: dict[str, list[int]] = {}
    for r in rows:  # as many classes and steps as there are encodings, lengths and P_STEPS
        counts.setdefault(r["class"], [0] * P_STEPS)[r["step"]] = r["count"]
    limits = {}
    for name, by_step in counts.items():
        random = 2 * sum(by_step[P_STEPS // 2:])
        for first in range(1, P_STEPS):
            passing = sum(by_step[first:])
            # Counts vary by their square root, which matters where a class has few strings.
            if passing - random * (1 - first / P_STEPS) <= max_false * passing + math.sqrt(passing):
                limits[name] = first / P_STEPS
                break
    return limits


def find_secrets(docs: DataFrame, max_false: float = 0.05, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` for every row of ``docs``.

    A span has ``start`` and ``end`` (code points, end exclusive) and ``kind``: ``assign``
    (a value given to a password, token or key), ``access`` (an access key id), ``hex``
    (a hexadecimal string) or ``random`` (any other string that passes the tests of
    randomness, with at most ``max_false`` of them expected to be none).  Spans are in
    order of start and kind.  A null text counts as empty and has none.
    """
    found = write_and_read(docs.select(
        F.col(id_col).alias("doc_id"), _spans(F.col(text_col)).alias("found")), "secret-candidates")
    limits = least_p_values(found, max_false)
    limit = F.create_map(*[F.lit(x) for kv in limits.items() for x in kv]) if limits else None

    def passes(s: Column) -> Column:
        if limit is None:
            return s["class"].isNull()
        return s["class"].isNull() | F.coalesce(s["p"] >= limit[s["class"]], F.lit(False))

    names = F.array(*map(F.lit, KINDS))
    return found.select("doc_id", F.transform(F.filter("found", passes), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["kind"]).alias("kind"))).alias("spans"))
