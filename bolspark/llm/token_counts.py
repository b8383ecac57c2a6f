"""Exact token counts of texts and of every prefix of them.

A byte-pair encoding is the only way to cut a piece of text into tokens in
which no two neighbours could have merged across their border earlier.  So
the token that ends at each byte follows from the tokens that end before it,
and one pass over a piece stores the token count of each of its prefixes.
Questions like "how many tokens has the first half" or "how much text fits in
512 tokens" are then answered from the stored counts, without encoding again.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bolspark.llm.bpe import _SHIFT, CACHE_WORDS, Bpe
from bolspark.llm.words import text_column
from bolspark.session import read_table

_NEVER = 1 << 60


class PrefixCounter:
    """Token counts at every prefix, for byte-level vocabularies that keep white space."""

    def __init__(self, spec: str):
        self.bpe = bpe = Bpe(spec)
        if bpe.lower or bpe.composed or bpe.suffix:
            raise ValueError("prefix counts need a vocabulary that keeps the text as it is")
        self.tokens = {bytes(bpe.to_byte[c] for c in s): i for i, s in bpe.strings.items() if s not in bpe.special}
        self.longest = max(map(len, self.tokens))
        made_by = {}
        for pair, rank in bpe.ranks.items():
            made_by.setdefault(bpe.made[rank], (rank, *divmod(pair, _SHIFT)))
        self.made_by = made_by
        self.borders: dict[int, bool] = {}
        self.words: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Symbols at the left (1) or right (2) edge while a token forms: each with the rank that replaces it."""
        edge, until = [], _NEVER
        while True:
            edge.append((token, until))
            if token not in self.made_by:
                return edge[::-1]
            until, token = self.made_by[token][0], self.made_by[token][side]

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether two tokens can stand next to each other: no merge crosses their border before both are formed."""
        key = left * _SHIFT + right
        known = self.borders.get(key)
        if known is None:
            a, b = self._edge(left, 2), self._edge(right, 1)
            i = j = 0
            known = True
            while True:
                cross = self.bpe.ranks.get(a[i][0] * _SHIFT + b[j][0], _NEVER)
                # Equal ranks merge from left to right.
                if cross < a[i][1] and cross <= b[j][1] and cross < _NEVER:
                    known = False
                    break
                if i == len(a) - 1 and j == len(b) - 1:
                    break
                if a[i][1] <= b[j][1]:
                    i += 1
                else:
                    j += 1
            if len(self.borders) >= 4 * CACHE_WORDS:
                self.borders.clear()
            self.borders[key] = known
        return known

    def piece_counts(self, piece: bytes) -> list[int]:
        """Tokens of the first 0, 1, ... bytes of one piece."""
        tokens, apart, known, longest = self.tokens.get, self.stays_apart, self.borders.get, self.longest
        counts, last = [0], [-1]
        for end in range(1, len(piece) + 1):
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                token = tokens(piece[start:end])
                if token is None:
                    continue
                if start:
                    fits = known(last[start] * _SHIFT + token)
                    if not (apart(last[start], token) if fits is None else fits):
                        continue
                counts.append(counts[start] + 1)
                last.append(token)
                break
        return counts

    def prefix_counts(self, text: str) -> np.ndarray:
        """Tokens of the first 0, 1, ... characters of a text (inside a character: of the text before it).

        Entry k is the number of tokens of ``text[:k]`` encoded alone.
        """
        bpe, out, total = self.bpe, [np.zeros(1, np.int64)], 0
        for part in bpe.split_special.split(text) if bpe.split_special else [text]:
            if part in bpe.special:
                # A cut special token is ordinary text and joins the part before it.
                out.append(np.array([before_part + self.count(before + part[:k]) for k in range(1, len(part))]
                                    + [total + 1]))
                total += 1
                continue
            before_part, before = total, part
            for match in bpe.pattern.finditer(part):
                piece = match.group()
                ends = np.cumsum([len(c.encode()) for c in piece])
                counts = np.array(self.piece_counts(piece.encode()))
                begin = match.start()
                blank = begin - len(regex.search(r"\s*\Z", part[:begin]).group())
                own = total + counts[ends]
                if blank < begin and piece[0].isspace():
                    # White space up to the cut is one piece there: it joins what stood before.
                    lead = len(piece) - len(piece.lstrip())
                    words = total - sum(self._blank(part, blank, begin))
                    own[:lead] = [words + self.piece_counts(part[blank:begin + k].encode())[-1] for k in range(1, lead + 1)]
                out.append(own)
                total += int(counts[-1])
        return np.concatenate(out)

    def _blank(self, part: str, start: int, stop: int) -> list[int]:
        """Token counts of the white-space pieces between two places."""
        return [self.piece_counts(m.group().encode())[-1] for m in self.bpe.pattern.finditer(part, start)
                if m.end() <= stop]

    def fitting(self, text: str, budget: int) -> int:
        """Characters of the longest prefix that has at most ``budget`` tokens."""
        return int(np.flatnonzero(self.prefix_counts(text) <= budget)[-1])

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        bpe, total = self.bpe, 0
        if bpe.split_special and any(s in text for s in bpe.special):
            parts = bpe.split_special.split(text)
            return sum(1 if p in bpe.special else self.count(p) for p in parts)
        # A space between two words belongs to the second, so words with their space can be remembered.
        words = text.split(" ") if "  " not in text else _BETWEEN_WORDS.split(text)
        total = self._pieces(words[0])
        known = self.words
        for word in words[1:]:
            found = known.get(word)
            if found is None:
                if len(known) >= 2 * CACHE_WORDS:
                    known.clear()
                found = known[word] = self._pieces(" " + word)
            total += found
        return total

    def _pieces(self, text: str) -> int:
        total, known = 0, self.pieces
        for piece in [text] if text.isascii() and text[1:].isalpha() and text[0] == " " else self.bpe.pattern.findall(text):
            found = known.get(piece)
            if found is None:
                if len(known) >= 2 * CACHE_WORDS:
                    known.clear()
                found = known[piece] = self.piece_counts(piece.encode())[-1]
            total += found
        return total


_BETWEEN_WORDS = regex.compile(r"(?<=\S) (?=\S)")


@functools.lru_cache(maxsize=2)
def counter(spec: str) -> PrefixCounter:
    """The counter of a vocabulary file's content, kept by each Python worker."""
    return PrefixCounter(spec)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``n_tokens long`` added: the exact tokens of each whole text.

    ``vocabulary`` is the path of a byte-level vocabulary file.  Special
    strings inside a text count as one token.  Null and empty texts have none.
    A column of ``docs`` named ``n_tokens`` is replaced.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = file.read()
    docs = docs.drop("n_tokens")

    def count(batches):
        tokens = counter(spec)
        for batch in batches:
            data, offsets = text_column(batch, "text")
            counts = [tokens.count(data[a:b].tobytes().decode()) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.record_batch([*batch.columns, pa.array(counts, pa.int64())], [*batch.schema.names, "n_tokens"])

    return docs.mapInArrow(count, T.StructType([*docs.schema, T.StructField("n_tokens", T.LongType())]))


def token_count_report(spark: SparkSession, tables: str, vocabulary: str | None = None, limit: int = 512) -> DataFrame:
    """Size of every ``documents`` text in bytes and tokens, and whether it exceeds ``limit`` tokens.

    Columns: ``doc_id, n_bytes, n_tokens, over_limit``.  The vocabulary is
    ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR`` unless given.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(docs, vocabulary).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
