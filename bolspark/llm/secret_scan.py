"""Find secrets - passwords, access keys, tokens - in texts.

Some secrets show by their form: a value assigned to a word like
``password``, an access key with its fixed beginning, a long run of hex digits.
Others are only random: a window slides over each long string of key-like
characters, and where the Shannon entropy of its characters exceeds what
words, paths and names reach, the string is taken for a secret.  The window's
character counts are updated step by step, so a long string costs one pass.
Well-known harmless strings are on a list of exceptions.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bolspark.session import read_table

#: Secrets that show by their form: pattern, the group that must be long enough, its least length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
#: Name of secrets found by entropy; kinds at one place are listed in this order.
RANDOM = "random"
KINDS = [*FORMS, RANDOM]

#: Characters of the sliding window, and the least length of a string to look at.
WINDOW = 20
#: Character classes, narrowest first, and the bits per character from which a window of one counts as random.
#: Random windows have about 3.3 bits in hex digits and 4 in letters and digits; long words stay below 3.6.
CLASSES = [
    ("hex", re.compile(r"[0-9a-f]+|[0-9A-F]+"), 2.9),
    ("letters and digits", re.compile(r"[A-Za-z0-9]+"), 3.65),
    ("base64", re.compile(r"[A-Za-z0-9+/_=-]+"), 3.75),
]
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")

#: Whole strings that are no secrets.
ALLOWED = re.compile("|".join([
    r"(?>(?:(?:[A-Z]?[a-z]+|[A-Z]+)[0-9]{0,3}|[0-9]{1,8})?(?:[-+/_=]+|\Z))+",  # names, paths
    r"(?>[A-Z]?[a-z]{2,}|[A-Z]{2,5})+[0-9]{0,4}",  # names in camel case
    r"[-+/_=0-9]+",  # numbers, dates, rulers
    r"(?i:sha-?[0-9]{1,3}|md5)[-=/].*",  # published digests
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # UUIDs
    r"(?i:.*(?:example|placeholder|changeme|x{6}|0{8}|abcdefgh|12345678).*)",  # stand-ins
]))
#: What stands before published digests.
ALLOWED_BEFORE = re.compile(r"(?i:sha-?[0-9]{1,3}|md5|commit|revision|base64)[-:=, ]{0,2}\Z")

_TERMS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def random_spans(string: str, least_bits: float) -> Iterator[tuple[int, int]]:
    """Parts of a string covered by windows that have a digit, a letter and at least ``least_bits`` of entropy."""
    counts = Counter(string[:WINDOW])
    terms = sum(_TERMS[n] for n in counts.values())
    digits = sum(c.isdigit() for c in string[:WINDOW])
    # log2(W) - sum(n * log2(n)) / W is the entropy of W characters with the counts n.
    most_terms = (math.log2(WINDOW) - least_bits) * WINDOW
    begin = end = -1
    for at in range(len(string) - WINDOW + 1):
        if at:
            old, new = string[at - 1], string[at + WINDOW - 1]
            terms += _TERMS[counts[old] - 1] - _TERMS[counts[old]]
            counts[old] -= 1
            terms += _TERMS[counts[new] + 1] - _TERMS[counts[new]]
            counts[new] += 1
            digits += new.isdigit() - old.isdigit()
        if terms <= most_terms and 0 < digits < WINDOW:
            if at > end:
                if end > 0:
                    yield begin, end
                begin = at
            end = at + WINDOW
    if end > 0:
        yield begin, end


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of the secrets of a text, by start and then by the order of ``KINDS``."""
    found = []
    for kind, (pattern, group, least) in FORMS.items():
        # Short matches are dropped afterwards: a pattern that asks for the length would go on inside them.
        runs = pattern.finditer(text) if kind != "hex" else _LONG_HEX.finditer(text)
        found += [(kind, *m.span()) for m in runs if len(m.group(group)) >= least]
    known = bytearray(len(text))
    for _, start, end in found:
        known[start:end] = b"\1" * (end - start)
    for m in _CANDIDATE.finditer(text):
        string, offset = m.group(), m.start()
        if ALLOWED.fullmatch(string) or ALLOWED_BEFORE.search(text, max(0, offset - 12), offset):
            continue
        bits = next(bits for _, pattern, bits in CLASSES if pattern.fullmatch(string))
        for start, end in random_spans(string, bits):
            if 1 not in known[offset + start:offset + end]:
                found.append((RANDOM, offset + start, offset + end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


#: A run of hex digits is all or nothing, so the length may stand in the pattern, which passes short runs faster.
_LONG_HEX = re.compile(rf"[0-9a-f]{{{FORMS['hex'][2]},}}")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets`` added: kind, start and end (in characters, end exclusive) of each secret in ``text``.

    Kinds are those of ``FORMS``, each without overlaps of its own, and
    ``random`` for strings found by entropy outside of these.  Null and empty
    texts have none.  Repeated rows stay, each with its secrets; an empty table
    stays empty.  A column of ``docs`` named ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                         T.StructField("end", T.LongType())])

    def scan(batches):
        for batch in batches:
            spans = [[dict(zip(span.names, s)) for s in secret_spans(text.as_py() or "")] for text in batch.column("text")]
            column = pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
            yield pa.record_batch([*batch.columns, column], [*batch.schema.names, "secrets"])

    return docs.mapInArrow(scan, T.StructType([*docs.schema, T.StructField("secrets", T.ArrayType(span))]))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every ``documents`` text: how many of each form, and where all of them are.

    Columns: ``doc_id, n_assign, n_access, n_hex, base_sha256`` (of the listed
    places of those three), ``spans`` (``kind:start:end`` of all, comma-joined).
    """
    found = find_secrets(read_table(spark, tables, "documents").select("doc_id", "text")).drop("text")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in FORMS]
    by_form = F.filter("secrets", lambda s: s["kind"] != RANDOM)
    return found.select("doc_id", *counts, F.sha2(_listed(by_form), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
