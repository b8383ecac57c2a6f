"""Transcript normalisation as Spark column expressions.

Three normal forms are used throughout:

* ``raw``     light cleanup: NFC, noise tags removed, joiners dropped, repeated
              punctuation collapsed, blanks squeezed.  Base of the other two.
* ``indic``   Devanagari-aware form used for training labels and indic scoring.
* ``whisper`` lower-case, punctuation- and diacritic-free form used for
              comparable whisper-style scoring.

Everything is a chain of built-in expressions (``regexp_replace``,
``translate``, ``lower``) so it stays inside the JVM.  Unicode normal forms
(NFC / NFKD) have no Spark built-in; by default they call the ICU library that
ships with Spark through ``reflect``.  ``set_unicode_backend("python")``
switches to an Arrow-batched pandas UDF over :mod:`unicodedata` instead.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODES = ("raw", "indic", "whisper")
SCORING_MODES = ("whisper", "indic")

# White space exactly as Python's str.split() / re "\s" sees it.  Java's "\s"
# is ASCII-only and its Unicode class lacks U+001C..U+001F, so it is spelled out.
WS_CHARS = (r"\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
            r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
# For Java, all separators are given as their category, which is looked up at once.
WS = r"[\t\n\x0B\f\r\x1C\x1D\x1E\x1F\x85\p{Z}]"
# The same characters as a text.
WS_TEXT = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
DEVANAGARI = r"[\x{0900}-\x{097F}]"

# Noise tags removed by the light cleanup (case ignored).
BRACKET_NOISE_WORDS = ("noise", "music", "silence", "laughter", "applause", "unk", "inaudible")
ANGLE_NOISE_WORDS = ("noise", "music", "silence", "unk", "inaudible")

# Token classes used by the scoring counters.
ENGLISH_TOKEN = r"^[A-Za-z][A-Za-z'\-]*$"
PROPER_NOUN_TOKEN = r"^[A-Z][A-Za-z'\-]*$"
NUMBER_TOKEN = r"^\p{Nd}+(?:[.,:/\-]\p{Nd}+)*$"

# Devanagari rules of the indic form, in the order they apply.
# Characters deleted outright: BOM U+FEFF, non-character U+FFFE, word joiner
# U+2060, soft hyphen U+00AD, zero-width non-joiner U+200C and joiner U+200D.
INDIC_DELETE = "\ufeff\ufffe\u2060\u00ad\u200c\u200d"
# One-for-one replacements: zero-width space U+200B -> blank, curly quotes
# U+2018 U+2019 -> ', U+201C U+201D -> ", en / em dash -> '-', '|' -> danda.
INDIC_MAP_FROM = "\u200b\u2018\u2019\u201c\u201d\u2013\u2014|"
INDIC_MAP_TO = " ''\"\"--\u0964"
# Multi-character replacements: ellipsis -> '...', U+0972 -> U+090F U+0945,
# and the precomposed nukta letters -> base letter + nukta U+093C
# (U+0929 U+0931 U+0934 U+0958..U+095F; their canonical decompositions).
INDIC_EXPAND = (
    ("\u2026", "..."),
    ("\u0972", "\u090f\u0945"),
    ("\u0929", "\u0928\u093c"),
    ("\u0931", "\u0930\u093c"),
    ("\u0934", "\u0933\u093c"),
    ("\u0958", "\u0915\u093c"),
    ("\u0959", "\u0916\u093c"),
    ("\u095a", "\u0917\u093c"),
    ("\u095b", "\u091c\u093c"),
    ("\u095c", "\u0921\u093c"),
    ("\u095d", "\u0922\u093c"),
    ("\u095e", "\u092b\u093c"),
    ("\u095f", "\u092f\u093c"),
)

# Letters the whisper form spells out after compatibility decomposition.
WHISPER_LETTERS = (
    ("œ", "oe"), ("ø", "o"), ("æ", "ae"), ("ß", "ss"),
    ("đ", "d"), ("ð", "d"), ("þ", "th"), ("ł", "l"),
)

_BACKEND = {"unicode": "jvm"}


def set_unicode_backend(name: str) -> None:
    """Choose how NFC / NFKD run: ``"jvm"`` (ICU via reflect) or ``"python"``."""
    if name not in ("jvm", "python"):
        raise ValueError(f"unknown unicode backend: {name}")
    _BACKEND["unicode"] = name


@F.pandas_udf(T.StringType())
def _nfc_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda x: "" if x is None else unicodedata.normalize("NFC", x))


@F.pandas_udf(T.StringType())
def _nfkd_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda x: "" if x is None else unicodedata.normalize("NFKD", x))


def nfc(col: Column) -> Column:
    """Canonical composition; null becomes ''."""
    if _BACKEND["unicode"] == "python":
        return _nfc_udf(col)
    return F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"),
                           F.coalesce(col, F.lit("")), F.lit(False))


def nfkd(col: Column) -> Column:
    """Compatibility decomposition; null becomes ''."""
    if _BACKEND["unicode"] == "python":
        return _nfkd_udf(col)
    return F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"),
                           F.coalesce(col, F.lit("")), F.lit(True))


def squeeze(col: Column) -> Column:
    """Runs of white space -> one blank, then trim."""
    return F.trim(_one_blank(col))


def _one_blank(col: Column, gap: str = WS) -> Column:
    """Runs of the class ``gap``, which holds the blank, -> one blank.

    Single blanks, by far the most of these runs, stay as they are and cost no replacement.
    """
    return F.regexp_replace(col, f"{gap}(?:(?<! )|{gap}){gap}*", " ")


def _single_blanks(col: Column) -> Column:
    """:func:`squeeze` for text that has no white space but blanks."""
    return F.trim(F.regexp_replace(col, "  +", " "))


def light_cleanup(col: Column) -> Column:
    """The ``raw`` form (null -> '')."""
    s = nfc(col)
    s = F.regexp_replace(s, r"\[(?iu:" + "|".join(BRACKET_NOISE_WORDS) + r")[^\]]*\]", " ")
    s = F.regexp_replace(s, r"<(?iu:" + "|".join(ANGLE_NOISE_WORDS) + r")[^>]*>", " ")
    for joiner in "\u200c\u200d":
        s = F.replace(s, F.lit(joiner), F.lit(""))
    s = F.regexp_replace(s, r"[।,.!?]+([।,.!?])", "$1")
    s = F.regexp_replace(_one_blank(s), " ([।,.!?;:%])", "$1")
    return F.trim(s)


def indic_rules(col: Column) -> Column:
    """Devanagari rules applied to an already cleaned text, whose white space is single blanks."""
    s = col
    for src, dst in INDIC_EXPAND:
        if unicodedata.is_normalized("NFC", src):  # a cleaned text holds no others
            s = F.replace(s, F.lit(src), F.lit(dst))
    s = F.translate(s, INDIC_MAP_FROM + INDIC_DELETE, INDIC_MAP_TO)
    s = F.regexp_replace(s, r":(?<=" + DEVANAGARI + r":)", "\u0903")
    s = F.replace(s, F.lit(" \u0964"), F.lit("\u0964"))
    return _single_blanks(s)


def whisper_rules(col: Column) -> Column:
    """Whisper-style folding applied to an already cleaned text, whose white space is single blanks."""
    s = F.lower(col)
    s = F.regexp_replace(s, r"[<\[][^>\]]*[>\]]", "")
    s = F.regexp_replace(s, r"\([^)]+\)", "")
    s = nfkd(s)
    for src, dst in WHISPER_LETTERS:
        s = F.replace(s, F.lit(src), F.lit(dst))
    s = F.regexp_replace(s, r"\p{Mn}+", "")
    s = F.regexp_replace(s, r"[\p{M}\p{S}\p{P}]+", " ")
    s = F.lower(s)
    return F.trim(_one_blank(s, r"[^\p{L}\p{N}_\x{0900}-\x{097F}]"))


def normalize_raw(col: Column) -> Column:
    return light_cleanup(col)


def normalize_indic(col: Column) -> Column:
    return indic_rules(light_cleanup(col))


def normalize_whisper(col: Column) -> Column:
    return whisper_rules(light_cleanup(col))


def normalize(col: Column, mode: str) -> Column:
    """Dispatch on the mode name at plan time."""
    if mode == "raw":
        return normalize_raw(col)
    if mode == "indic":
        return normalize_indic(col)
    if mode == "whisper":
        return normalize_whisper(col)
    raise ValueError(f"Unsupported normalization mode: {mode}")


def from_raw(raw: Column, mode: str) -> Column:
    """Normal form of ``mode`` from an already computed ``raw`` form."""
    if mode == "raw":
        return raw
    if mode == "indic":
        return indic_rules(raw)
    if mode == "whisper":
        return whisper_rules(raw)
    raise ValueError(f"Unsupported normalization mode: {mode}")


def words(col: Column) -> Column:
    """Maximal runs of non-white-space characters; blank text -> []."""
    return F.array_remove(F.split(col, WS + "+"), "")


def clean_words(col: Column) -> Column:
    """:func:`words` of a text in one of the normal forms, whose white space is single blanks."""
    return F.array_remove(F.split(col, " "), "")


def is_blank(col: Column) -> Column:
    """True when the text is null or holds only white space."""
    return F.coalesce(~F.regexp_like(col, F.lit(r"[^" + WS_CHARS + r"]")), F.lit(True))


def is_indic_blank(raw: Column) -> Column:
    """:func:`is_blank` of a cleaned text's indic form, without computing that form."""
    gone = INDIC_DELETE + "".join(src for src, dst in zip(INDIC_MAP_FROM, INDIC_MAP_TO) if dst == " ")
    return F.coalesce(~F.regexp_like(raw, F.lit(f"[^{WS_CHARS}{gone}]")), F.lit(True))


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode)."""
    return F.btrim(col, F.lit(WS_TEXT))


def count_matching(tokens: Column, pattern: str) -> Column:
    return F.size(F.filter(tokens, lambda t: F.regexp_like(t, F.lit(pattern))))


def any_matching(tokens: Column, pattern: str) -> Column:
    return F.exists(tokens, lambda t: F.regexp_like(t, F.lit(pattern)))


def has_devanagari(col: Column) -> Column:
    return F.regexp_like(col, F.lit(DEVANAGARI))


# --------------------------------------------------------------------------
# The same rules as SQL expressions over a text column ``{x}`` (DuckDB
# dialect), used as independent checks of the column functions above.
# --------------------------------------------------------------------------

def _sql_lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_SQL_WS = "[" + WS_CHARS + "]"


def _sql_raw(x: str) -> str:
    s = f"nfc_normalize(coalesce({x}, ''))"
    s = (f"regexp_replace({s}, {_sql_lit('(?i)\\[(?:' + '|'.join(BRACKET_NOISE_WORDS) + ')[^\\]]*\\]')}, ' ', 'g')")
    s = f"regexp_replace({s}, {_sql_lit('(?i)<(?:' + '|'.join(ANGLE_NOISE_WORDS) + ')[^>]*>')}, ' ', 'g')"
    s = f"translate({s}, {_sql_lit(chr(0x200c) + chr(0x200d))}, '')"
    s = f"regexp_replace({s}, {_sql_lit('([।,.!?]){2,}')}, '\\1', 'g')"
    s = f"regexp_replace({s}, {_sql_lit(_SQL_WS + '+([।,.!?;:%])')}, '\\1', 'g')"
    return f"trim(regexp_replace({s}, {_sql_lit(_SQL_WS + '+')}, ' ', 'g'))"


def _sql_indic(raw: str) -> str:
    s = f"translate({raw}, {_sql_lit(INDIC_DELETE)}, '')"
    s = f"translate({s}, {_sql_lit(INDIC_MAP_FROM)}, {_sql_lit(INDIC_MAP_TO)})"
    for src, dst in INDIC_EXPAND:
        s = f"replace({s}, {_sql_lit(src)}, {_sql_lit(dst)})"
    s = f"regexp_replace({s}, {_sql_lit('([' + chr(0x900) + '-' + chr(0x97f) + ']):')}, '\\1' || chr(2307), 'g')"
    s = f"replace({s}, {_sql_lit(' ' + chr(0x964))}, {_sql_lit(chr(0x964))})"
    return f"trim(regexp_replace({s}, {_sql_lit(_SQL_WS + '+')}, ' ', 'g'))"


#: SQL expression templates (``{x}`` = text column) for the raw and indic forms
#: and the blank test.
RAW_FORM_SQL = _sql_raw("{x}")
INDIC_FORM_SQL = _sql_indic(_sql_raw("{x}"))
NOT_BLANK_SQL = "regexp_matches(coalesce({x}, ''), " + _sql_lit("[^" + WS_CHARS + "]") + ")"
STRIP_WS_SQL = "regexp_replace({x}, " + _sql_lit("^" + _SQL_WS + "+|" + _SQL_WS + "+$") + ", '', 'g')"
