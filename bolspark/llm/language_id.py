"""Language identification with a small convolutional network over bytes.

Texts are cut into windows of 256 bytes.  Filters two, three and four bytes
wide slide over each window, the strongest response of each filter is kept,
and a softmax layer turns these into language scores.  The scores of all
windows of a text are averaged, so the whole text counts.  The network is
trained in numpy on labelled texts; a byte's response is a table lookup, which
makes scoring cheap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bolspark.llm.words import text_column
from bolspark.session import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
CLASSES = 64
#: Labelled texts that the network learns from (twice as many at most), and characters taken of each.
TRAINING_TEXTS = 3_000
TRAINING_BYTES = 2_048
UNDETERMINED = "und"


def _byte_classes() -> np.ndarray:
    """Letters without case, digits, other bytes of non-Latin characters; everything else is a gap."""
    table = np.zeros(256, np.uint8)
    for b in range(26):
        table[65 + b] = table[97 + b] = 1 + b
    table[48:58] = 27
    table[128:] = 28 + np.arange(128) % (CLASSES - 28)
    return table


_BYTE_CLASS = _byte_classes()
_LETTER = regex.compile(r"\p{L}")


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte classes of all windows of the texts, and the text each belongs to."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    flat = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    for text, at in zip(texts, (np.cumsum(counts) - counts) * WINDOW):
        flat[at: at + len(text)] = np.frombuffer(text, np.uint8)
    return _BYTE_CLASS[flat].reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


class ByteNetwork:
    """The network's parameters, training and scoring."""

    def __init__(self, languages: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [random.normal(0, 0.3, (w, CLASSES, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.weights = random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def _responses(self, windows: np.ndarray, tables: list) -> list[np.ndarray]:
        """Response of every filter at every place, from tables for two neighbouring bytes."""
        pairs = windows[:, :-1].astype(np.int32) * CLASSES + windows[:, 1:]
        two, (three, third), (four, last) = tables
        wide = np.take(three, pairs[:, :-1], 0)
        wide += np.take(third, windows[:, 2:], 0)
        widest = np.take(four, pairs[:, :-2], 0)
        widest += np.take(last, pairs[:, 2:], 0)
        return [np.take(two, pairs, 0), wide, widest]

    def tables(self) -> list:
        def pair(a, b):
            return (a[:, None] + b[None]).reshape(-1, FILTERS)

        two, three, four = self.filters
        return [pair(*two), (pair(three[0], three[1]), three[2]), (pair(four[0], four[1]), pair(four[2], four[3]))]

    def scores(self, windows: np.ndarray, tables: list) -> np.ndarray:
        """Language scores (before softmax) of each window."""
        out = [np.zeros((0, len(self.languages)), np.float32)]
        for a in range(0, len(windows), 128):
            pooled = np.concatenate([r.max(1) for r in self._responses(windows[a: a + 128], tables)], 1)
            out.append(np.tanh(pooled) @ self.weights + self.bias)
        return np.concatenate(out)

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 500, batch: int = 128, seed: int = 7) -> None:
        """Adam on the cross entropy; languages weigh the same however often they occur."""
        random = np.random.default_rng(seed)
        weight = len(labels) / np.maximum(1, np.bincount(labels, minlength=len(self.languages))) / len(self.languages)
        parameters = [*self.filters, self.weights, self.bias]
        first, second = ([np.zeros_like(p) for p in parameters] for _ in range(2))
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(labels), batch)
            x, y = windows[chosen], labels[chosen]
            places = [(r.argmax(1), r.max(1)) for r in self._responses(x, self.tables())]
            hidden = np.tanh(np.concatenate([m for _, m in places], 1))
            logits = hidden @ self.weights + self.bias
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(batch), y] -= 1
            error *= (weight[y] / batch)[:, None]
            back = (error @ self.weights.T) * (1 - hidden ** 2)
            gradients = []
            for k, width in enumerate(WIDTHS):
                at, part = places[k][0], back[:, k * FILTERS: (k + 1) * FILTERS]
                gradients.append(np.stack([np.bincount(
                    (np.take_along_axis(x, at + j, 1).astype(np.int64) * FILTERS + np.arange(FILTERS)).ravel(),
                    part.ravel(), CLASSES * FILTERS).reshape(CLASSES, FILTERS) for j in range(width)]))
            gradients += [hidden.T @ error, error.sum(0)]
            for p, g, m, v in zip(parameters, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def train_language_network(labelled: DataFrame) -> ByteNetwork | None:
    """Network for the languages in ``labelled(doc_id, text, lang)``; None without a labelled text.

    Learns from about ``TRAINING_TEXTS`` texts, spread evenly over the
    languages and chosen by a hash of ``doc_id``, and from ``TRAINING_BYTES``
    characters of each, at a place that the hash decides too.
    """
    labelled = labelled.where("text is not null and lang is not null")
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    languages = [r["lang"] for r in counts]
    if not languages:
        return None
    key = F.xxhash64("doc_id")
    share = F.create_map(*[F.lit(x) for r in counts for x in (
        r["lang"], min(1.0, TRAINING_TEXTS / len(languages) / r["count"]))])[F.col("lang")]
    place = F.pmod(key, F.greatest(F.length("text") - TRAINING_BYTES, F.lit(1))).cast("int") + 1
    rows = (labelled.where(F.pmod(key, F.lit(1 << 20)) <= share * (1 << 20))
            .select(F.substring(F.col("text"), place, F.lit(TRAINING_BYTES)).alias("text"), "lang", key.alias("key"))
            .orderBy("key", "text").limit(2 * TRAINING_TEXTS).select("text", "lang").collect())
    windows, owner = windows_of([t.encode() for t, _ in rows])
    filled = (windows > 0).sum(1) >= min(32, (windows > 0).sum(1).max())
    labels = np.array([languages.index(lang) for _, lang in rows])[owner]
    network = ByteNetwork(languages)
    if filled.any():
        network.fit(windows[filled], labels[filled])
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred string`` and ``lang_score double`` added, from ``text`` alone.

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text when there is no network.  The score is the probability of the
    predicted language.  Columns of ``docs`` named like the new ones are
    replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")

    def predict(batches):
        tables = network.tables() if network else None
        for batch in batches:
            data, offsets = text_column(batch, "text")
            found, sure = [], []
            a = 0
            while a < batch.num_rows:
                b = min(batch.num_rows, max(a + 1, int(np.searchsorted(offsets, offsets[a] + (1 << 20), "right")) - 1))
                texts = [data[offsets[r]: offsets[r + 1]].tobytes() for r in range(a, b)]
                lettered = [network is not None and _LETTER.search(t.decode()) is not None for t in texts]
                if network:
                    windows, owner = windows_of(texts)
                    # A window counts by the share of it that is text.
                    amount = (windows > 0).sum(1) + 1e-6
                    scores = np.zeros((len(texts), len(network.languages)))
                    np.add.at(scores, owner, network.scores(windows, tables) * amount[:, None])
                    scores /= np.bincount(owner, amount, len(texts))[:, None] + 1e-9
                    chance = np.exp(scores - scores.max(1, keepdims=True))
                    chance /= chance.sum(1, keepdims=True)
                    best = chance.argmax(1)
                for k, has in enumerate(lettered):
                    found.append(network.languages[best[k]] if has else UNDETERMINED)
                    sure.append(float(chance[k, best[k]]) if has else 0.0)
                a = b
            yield pa.record_batch([*batch.columns, pa.array(found, pa.string()), pa.array(sure, pa.float64())],
                                  [*batch.schema.names, "lang_pred", "lang_score"])

    return docs.mapInArrow(predict, T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()),
                                                  T.StructField("lang_score", T.DoubleType())]))


def held_out() -> F.Column:
    """A fixed quarter of the documents, kept from training to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def language_report(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every ``documents`` text; held-out rows take no part in training.

    Columns: ``doc_id, held_out, lang_pred, score``.
    """
    docs = read_table(spark, tables, "documents")
    network = train_language_network(docs.where(~held_out()).select("doc_id", "text", "lang"))
    predicted = identify_languages(docs.select("doc_id", "text"), network)
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
