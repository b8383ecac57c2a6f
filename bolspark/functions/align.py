"""Per-row alignment helpers that have no Spark built-in.

* :func:`word_edit_ops` - minimum word edit distance between two normalised
  texts together with the substitution count of the canonical alignment
  (fewest substitutions among all minimum-cost alignments).  From the pair
  (cost, S) and the two word counts n, m the remaining counts follow:
  D = (cost - S + n - m) / 2, I = (cost - S - n + m) / 2, H = n - S - D.
* :func:`edit_ratio` - ``1 - SequenceMatcher.ratio()`` (Ratcliff-Obershelp,
  with its automatic junk heuristic), used by the correction guard.
* :func:`char_distance` - character (code point) edit distance by the
  bit-parallel algorithm of Myers (1999) in Hyyrö's formulation: one pass
  over the shorter text, each step a dozen operations on n-bit integers.
  :func:`long_pair_char_distance` applies it to long pairs (see
  ``LONG_PAIR_CELLS``), :func:`short_pair_char_distance` covers the others.
  Spark's ``levenshtein`` gives the same numbers, but compares UTF-8 bytes
  anew for each pair of characters, which costs more than the batched tables.

All are Arrow-batched pandas UDFs: rows are independent, so Spark spreads
them over all tasks and each batch crosses the JVM/Python boundary once.
Short texts are compared many pairs at a time (:func:`_table_costs`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from difflib import SequenceMatcher
from itertools import zip_longest

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EDIT_OPS_TYPE = T.StructType([
    T.StructField("cost", T.LongType(), False),
    T.StructField("substitutions", T.LongType(), False),
])

#: Pairs with more than this many character cells (len(ref) * len(hyp)) get
#: their character distance from :func:`char_distance` inside the batch;
#: smaller pairs are left null for :func:`short_pair_char_distance`.
#: It is a UDF of its own, not a field of the word-ops result, so reports
#: that need no character counts never call it (the projection is pruned).
LONG_PAIR_CELLS = 200_000


#: Longer word list at or below this length: the plain-Python table is
#: faster than a numpy step per token (whose call overhead dominates short
#: pairs); above it the vectorised rows win.
SMALL_PAIR_WORDS = 64

#: Texts up to this many characters are compared many pairs at a time.
SHORT_TEXT_CHARS = 256

#: Pairs whose tables are filled together: enough to spread numpy's cost per
#: step, few enough that three diagonals of each table stay in the cache.
TABLES_AT_ONCE = 500


def _differing(ref: list[str], hyp: list[str]) -> tuple[list[str], list[str]]:
    """Both lists without the words that they share at the start and at the end."""
    first, most = 0, min(len(ref), len(hyp))
    while first < most and ref[first] == hyp[first]:
        first += 1
    last = 0
    while last < most - first and ref[-1 - last] == hyp[-1 - last]:
        last += 1
    return ref[first:len(ref) - last], hyp[first:len(hyp) - last]


def align_words(ref: list[str], hyp: list[str]) -> tuple[int, int]:
    """(cost, substitutions) of the canonical word alignment of two token lists.

    Weighted edit distance with substitution weight W + 1 and insertion /
    deletion weight W, W larger than any possible substitution count, so the
    optimum minimises cost first and substitutions second:
    total = cost * W + S.  The pair is symmetric in cost and S, so the longer
    list runs along the rows.  Equal words at either end cost nothing in some
    best alignment, so only what lies between them is compared.
    """
    ref, hyp = _differing(ref, hyp)
    if len(ref) < len(hyp):
        ref, hyp = hyp, ref
    n, m = len(ref), len(hyp)
    if m == 0:
        return n, 0
    w = n + 1
    total = _small_table(ref, hyp, w) if n <= SMALL_PAIR_WORDS else _vector_table(ref, hyp, w)
    return total // w, total % w


def _small_table(ref: list[str], hyp: list[str], w: int) -> int:
    """Row-by-row table in plain Python; one row per word of ``hyp``."""
    sub = w + 1
    row = [i * w for i in range(len(ref) + 1)]
    for j, tok in enumerate(hyp, 1):
        left = j * w
        new = [left]
        for i, r in enumerate(ref):
            best = row[i] + (0 if r == tok else sub)
            up = row[i + 1] + w
            if up < best:
                best = up
            left += w
            if left < best:
                best = left
            new.append(best)
            left = best
        row = new
    return row[-1]


def _vector_table(ref: list[str], hyp: list[str], w: int) -> int:
    """Same table, one vectorised numpy step per word of ``hyp``.

    Cells hold what is saved against deleting and inserting all words, so a
    step that leaves out a word changes nothing.  The least number of errors
    is found first; it limits how many words can be left out on either side,
    and only cells within these limits are filled.
    """
    n, m = len(ref), len(hyp)
    errors = char_distance(ref, hyp)
    deleted, inserted = (errors + n - m) // 2, (errors - n + m) // 2
    vocab: dict[str, int] = {}
    ref_ids = np.array([vocab.setdefault(t, len(vocab)) for t in ref])
    saved = np.zeros(n + 1, dtype=np.int64)
    for j, tok in enumerate(hyp):
        first, last = max(0, j - inserted), min(n, j + 1 + deleted)
        cells = saved[first:last + 1]
        paired = cells[:-1] + np.where(ref_ids[first:last] == vocab.get(tok, -1), 2 * w, w - 1)
        np.maximum(cells[1:], paired, out=cells[1:])
        np.maximum.accumulate(cells, out=cells)
    return (n + m) * w - int(saved[n])


def char_distance(a: Sequence[str], b: Sequence[str]) -> int:
    """Edit distance between two strings, counted in code points, or between two lists of words."""
    if len(a) < len(b):
        a, b = b, a
    if not b:
        return len(a)
    peq: dict[str, int] = {}
    for i, ch in enumerate(a):
        peq[ch] = peq.get(ch, 0) | (1 << i)
    mask = (1 << len(a)) - 1
    pv, mv = mask, 0
    for ch in b:
        eq = peq.get(ch, 0)
        xv = eq | mv
        xh = ((((eq & pv) + pv) ^ pv) | eq) & mask
        ph = ((mv | (mask ^ (xh | pv))) << 1 | 1) & mask
        pv = ((pv & xh) << 1) | (mask ^ (xv | ph))
        mv = ph & xv
    # The last column starts at len(b); pv and mv tell where it goes up and down.
    return len(b) + (pv & mask).bit_count() - mv.bit_count()


def _table_costs(refs: Sequence, hyps: Sequence, codes: Callable[[list], np.ndarray], gap: int, pair: int) -> np.ndarray:
    """Least cost of turning each of ``refs`` into the one of ``hyps`` at the same place.

    Leaving out or adding an item costs ``gap``, replacing one ``pair``.
    ``codes`` turns texts into numbers, one column per text.  Pairs of similar
    length are done together.
    """
    lengths = np.array([(len(r), len(h)) for r, h in zip(refs, hyps)]).reshape(-1, 2)
    order = np.argsort(lengths.sum(axis=1))
    costs = np.zeros(len(order), dtype=np.int64)
    for start in range(0, len(order), TABLES_AT_ONCE):
        some = order[start:start + TABLES_AT_ONCE]
        costs[some] = _fill_tables(codes([refs[i] for i in some]), codes([hyps[i] for i in some]), *lengths[some].T, gap, pair)
    return costs


def _fill_tables(ref: np.ndarray, hyp: np.ndarray, n: np.ndarray, m: np.ndarray, gap: int, pair: int) -> np.ndarray:
    """Fill the tables of several pairs, sorted by length, diagonal by diagonal.

    Cells hold what is saved against leaving out and adding all items.  They
    need only cells of the two diagonals before, so a whole diagonal of all
    tables is one step.  What follows a text's end is never read: each pair's
    cost is taken where its own texts end.
    """
    rows, columns = len(ref), len(hyp)
    ref, backwards = np.ascontiguousarray(ref), np.ascontiguousarray(hyp[::-1])
    number = np.int16 if (rows + columns) * pair < 2 ** 15 else np.int32
    before, last, now = np.zeros((3, rows + 1, len(n)), dtype=number)
    ends = np.searchsorted(n + m, np.arange(rows + columns + 2)).tolist()
    saved = np.zeros(len(n), dtype=np.int64)
    for k in range(2, rows + columns + 1):
        first, stop = max(1, k - columns), min(rows + 1, k)
        same = ref[first - 1:stop - 1] == backwards[columns - k + first:columns - k + stop]
        paired = same * number(pair)
        paired += before[first - 1:stop - 1]
        paired += 2 * gap - pair
        cells = np.maximum(last[first - 1:stop - 1], last[first:stop], out=now[first:stop])
        np.maximum(cells, paired, out=cells)
        if ends[k] < ends[k + 1]:
            done = np.arange(ends[k], ends[k + 1])
            saved[done] = now[n[done], done]
        before, last, now = last, now, before
    return (n + m) * gap - saved


def _char_codes(texts: list[str]) -> np.ndarray:
    """Code points; numpy keeps texts as rows of them."""
    return np.array(texts, dtype=str).view(np.int32).reshape(len(texts), -1).T


def align_pairs(refs: list[list[str]], hyps: list[list[str]]) -> np.ndarray:
    """:func:`align_words` of many pairs, one row each."""
    pairs = [_differing(r, h) for r, h in zip(refs, hyps)]
    short = [max(len(r), len(h)) <= SMALL_PAIR_WORDS for r, h in pairs]
    ids: dict[str, int] = {}

    def codes(texts: list[list[str]]) -> np.ndarray:
        numbers = [[ids.setdefault(w, len(ids)) for w in words] for words in texts]
        return np.array([*zip_longest(*numbers, fillvalue=-1)], dtype=np.int32).reshape(-1, len(texts))

    out = np.array([(0, 0) if s else align_words(r, h) for (r, h), s in zip(pairs, short)], dtype=np.int64).reshape(-1, 2)
    w = SMALL_PAIR_WORDS + 1
    total = _table_costs(*[[p[side] for p, s in zip(pairs, short) if s] for side in (0, 1)], codes, w, w + 1)
    out[short] = np.stack([total // w, total % w], axis=1)
    return out


def char_distances(refs: list[str], hyps: list[str]) -> np.ndarray:
    """:func:`char_distance` of many pairs."""
    short = [max(len(r), len(h)) <= SHORT_TEXT_CHARS for r, h in zip(refs, hyps)]
    out = np.array([0 if s else char_distance(r, h) for r, h, s in zip(refs, hyps, short)], dtype=np.int64)
    out[short] = _table_costs(*[[t for t, s in zip(side, short) if s] for side in (refs, hyps)], _char_codes, 1, 1)
    return out


def _split(text) -> list[str]:
    return text.split() if isinstance(text, str) else []


def _long_pair_distance(r, h):
    r, h = r or "", h or ""
    return char_distance(r, h) if len(r) * len(h) > LONG_PAIR_CELLS else None


@F.pandas_udf(EDIT_OPS_TYPE)
def _edit_ops_udf(ref: pd.Series, hyp: pd.Series) -> pd.DataFrame:
    arr = align_pairs([_split(r) for r in ref], [_split(h) for h in hyp])
    return pd.DataFrame({"cost": arr[:, 0], "substitutions": arr[:, 1]})


@F.pandas_udf(T.LongType())
def _long_pair_udf(ref: pd.Series, hyp: pd.Series) -> pd.Series:
    return pd.Series(pd.array([_long_pair_distance(r, h) for r, h in zip(ref, hyp)], dtype="Int64"))


@F.pandas_udf(T.LongType())
def _short_pair_udf(ref: pd.Series, hyp: pd.Series) -> pd.Series:
    short = [isinstance(r, str) and isinstance(h, str) and len(r) * len(h) <= LONG_PAIR_CELLS for r, h in zip(ref, hyp)]
    out = pd.Series(pd.array([None] * len(short), dtype="Int64"))
    out[short] = char_distances(ref[short].tolist(), hyp[short].tolist())
    return out


def word_edit_ops(ref_text: Column, hyp_text: Column) -> Column:
    """Struct(cost, substitutions) for two normalised texts split on blanks."""
    return _edit_ops_udf(ref_text, hyp_text)


def long_pair_char_distance(ref_text: Column, hyp_text: Column) -> Column:
    """Character edit distance for pairs over ``LONG_PAIR_CELLS`` cells, else null."""
    return _long_pair_udf(ref_text, hyp_text)


def short_pair_char_distance(ref_text: Column, hyp_text: Column) -> Column:
    """Character edit distance for pairs up to ``LONG_PAIR_CELLS`` cells, else null; null for a null text."""
    return _short_pair_udf(ref_text, hyp_text)


@F.pandas_udf(T.DoubleType())
def _edit_ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    matcher = SequenceMatcher()
    ratios = []
    for before, after in zip(a.fillna(""), b.fillna("")):
        matcher.set_seqs(before, after)
        ratios.append(1.0 - matcher.ratio())
    return pd.Series(ratios, dtype="float64")


def edit_ratio(original: Column, corrected: Column) -> Column:
    return _edit_ratio_udf(original, corrected)
