"""Byte-pair encoding of text with a given vocabulary file, and back.

A piece of text starts as a doubly linked list of its byte symbols.  A
priority queue holds the merges that neighbours allow, lowest rank first and
leftmost among equals; entries whose symbols have changed since are skipped.
Decoding concatenates vocabulary strings.

Vocabulary files are JSON files of the ``tokenizers`` format with a BPE model
over bytes.  They are read on the driver and sent to the tasks with the job.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import struct
import unicodedata
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bolspark.llm.words import text_column
from bolspark.session import read_table

#: How byte-level vocabularies of this kind split text when the file names no pattern.
DEFAULT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words, and pieces of words, remembered by one Python worker (about 100 MB).
CACHE_WORDS = 200_000
_SHIFT = 1 << 24


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next free one from U+0100."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    free = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(free)) for b in range(256)]


class Bpe:
    """One vocabulary: encode texts to ids and decode ids to text."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        if model["type"] != "BPE":
            raise ValueError("the vocabulary file holds no BPE model")
        vocab = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.strings = {i: s for s, i in (vocab | self.special).items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.special_bytes = [s.encode() for s in self.special]
        text = json.dumps(parsed["normalizer"])
        self.lower, self.composed = '"Lowercase"' in text, '"NFC"' in text
        splits = regex.findall(r'"Regex": "((?:[^"\\]|\\.)*)"', json.dumps(parsed["pre_tokenizer"]))
        self.pattern = regex.compile(json.loads(f'"{splits[0]}"') if splits else DEFAULT_PATTERN)
        symbols = byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.final = [vocab[s + self.suffix] for s in symbols]
        # (left id, right id) in one number -> rank; rank -> new id.
        self.ranks, self.made = {}, []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocab[left] * _SHIFT + vocab[right]] = rank
            self.made.append(vocab[left + right])
        #: Place of each merge in the queue: lower ranks first, then (added to it) places further left.
        self.order = {pair: rank * _SHIFT for pair, rank in self.ranks.items()}
        self.joined_by_bytes = bool(parsed["decoder"])
        self.to_byte = {s: b for b, s in enumerate(symbols)}
        self.words: dict[bytes, tuple[bytes, str]] = {}
        self.pieces: dict[str, tuple[bytes, str]] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        order_of, made, shift = self.order.get, self.made, _SHIFT
        inner = self.inner
        ids = [inner[b] for b in piece]
        ids[-1] = self.final[piece[-1]]
        n = len(ids)
        queue = []
        left = ids[0]
        for i in range(1, n):
            right = ids[i]
            order = order_of(left * shift + right)
            if order is not None:
                queue.append(order + i - 1)
            left = right
        if not queue:
            return ids
        heapify(queue)
        # One more place stands beyond both ends (as place n and -1); no merge has its symbol.
        ids.append(-1)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        while queue:
            entry = heappop(queue)
            i = entry % shift
            j = after[i]
            if order_of(ids[i] * shift + ids[j]) != entry - i:
                continue  # stale: one of the two symbols has changed
            ids[i] = new = made[entry // shift]
            ids[j] = -1
            after[i] = k = after[j]
            before[k] = i
            order = order_of(new * shift + ids[k])
            if order is not None:
                heappush(queue, order + i)
            k = before[i]
            order = order_of(ids[k] * shift + new)
            if order is not None:
                heappush(queue, order + k)
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the strings of special tokens stand for their ids."""
        ids: list[int] = []
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            if self.composed:
                part = unicodedata.normalize("NFC", part)
            if self.lower:  # letter by letter: a final sigma is no special case
                part = part.replace("Σ", "σ").lower()
            for piece in self.pattern.findall(part):
                ids += self.merge(piece.encode())
        return ids

    def decode(self, ids) -> str:
        """Vocabulary strings of the ids: as bytes of text, or with one space between where the file has no decoder."""
        strings = [self.strings[i] for i in ids]
        if not self.joined_by_bytes:
            return " ".join(strings)
        data = b"".join(bytes(self.to_byte[c] for c in s) if s not in self.special else s.encode() for s in strings)
        return data.decode(errors="replace")

    def encode_words(self, data: bytes) -> tuple[bytes, str]:
        """Ids (little-endian 32-bit) and decoded text, word by word, for vocabularies that drop white space."""
        known, out = self.words, []
        for word in data.split():
            found = known.get(word)
            if found is None:
                if len(known) >= CACHE_WORDS:
                    known.clear()
                found = known[word] = self._word(word)
            out.append(found)
        return b"".join([f[0] for f in out]), " ".join([f[1] for f in out if f[0]])

    def _word(self, word: bytes) -> tuple[bytes, str]:
        """Ids and decoded text of a word; its letters and marks are pieces that many words share."""
        text = word.decode()
        if b"<|" in word:
            return self._coded(self.encode(text))
        if self.composed and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        if self.lower:
            text = text.replace("Σ", "σ").lower()
        if text.isascii() and text.isalpha():
            return self._coded(self.merge(text.encode()))
        pieces, known = [], self.pieces
        for piece in self.pattern.findall(text):
            found = known.get(piece)
            if found is None:
                if len(known) >= CACHE_WORDS:
                    known.clear()
                found = known[piece] = self._coded(self.merge(piece.encode()))
            pieces.append(found)
        return pieces[0] if len(pieces) == 1 else (b"".join([p[0] for p in pieces]), " ".join([p[1] for p in pieces]))

    def forget(self) -> None:
        """Free the remembered words; a worker goes on to tasks of other kinds."""
        self.words.clear()
        self.pieces.clear()

    def _coded(self, ids: list[int]) -> tuple[bytes, str]:
        return struct.pack(f"<{len(ids)}I", *ids), self.decode(ids)


@functools.lru_cache(maxsize=2)
def codec(spec: str) -> Bpe:
    """The vocabulary of a file's content, kept by each Python worker."""
    return Bpe(spec)


def _ids(ids: list[bytes], decoded: list[str]) -> pa.Array:
    bounds = pa.array(np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32))
    return pa.ListArray.from_arrays(bounds, pa.array(np.frombuffer(b"".join(ids), "<i4")))


def _digests(texts: list[bytes]) -> pa.Array:
    return pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())


#: What can be returned for each text: column type, and how it is made from ids (as bytes) and decoded texts.
RESULTS = {
    "ids": (T.ArrayType(T.IntegerType()), _ids),
    "n_tokens": (T.LongType(), lambda ids, decoded: pa.array([len(i) // 4 for i in ids], pa.int64())),
    "decoded": (T.StringType(), lambda ids, decoded: pa.array(decoded, pa.string())),
    "ids_sha256": (T.StringType(), lambda ids, decoded: _digests(ids)),
    "decoded_sha256": (T.StringType(), lambda ids, decoded: _digests([d.encode() for d in decoded])),
}


def encode_texts(docs: DataFrame, vocabulary: str, results: Sequence[str] = ("ids", "n_tokens", "decoded")) -> DataFrame:
    """``docs`` with ``ids array<int>``, ``n_tokens long`` and ``decoded string`` added, or other ``RESULTS``.

    ``vocabulary`` is the path of a vocabulary file.  Texts are encoded whole,
    without truncation or added tokens; ``decoded`` is what the ids stand for.
    The digests are SHA-256 in hex, of the ids as little-endian unsigned 32-bit
    integers and of the decoded text in UTF-8; they spare moving both out of
    the task.  Null and empty texts have no ids and decode to an empty string.
    Columns of ``docs`` named like the new ones are replaced.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = file.read()
    docs = docs.drop(*results)
    names = docs.columns

    def encode(batches):
        bpe = codec(spec)
        by_word = not bpe.joined_by_bytes and bpe.pattern.search(" ") is None
        for batch in batches:
            data, offsets = text_column(batch, "text")
            ids, decoded = [], []
            for r in range(batch.num_rows):
                text = data[offsets[r]: offsets[r + 1]].tobytes()
                if by_word:
                    own, back = bpe.encode_words(text)
                else:
                    own = np.array(bpe.encode(text.decode()), "<u4").tobytes()
                    back = bpe.decode(np.frombuffer(own, "<u4").tolist())
                ids.append(own)
                decoded.append(back)
            yield pa.record_batch([*batch.columns, *(RESULTS[name][1](ids, decoded) for name in results)], [*names, *results])
        bpe.forget()

    schema = T.StructType(list(docs.schema))
    for name in results:
        schema = schema.add(name, RESULTS[name][0])
    return docs.mapInArrow(encode, schema)


def encoding_report(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for each row of ``documents``.

    Columns: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.  The vocabulary
    is ``word_bpe_49k.json`` in the folder ``$TOKENIZER_DIR`` unless given.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return encode_texts(docs, vocabulary, ["n_tokens", "ids_sha256", "decoded_sha256"]).drop("text")
