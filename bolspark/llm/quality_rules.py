"""Quality rules learned from labelled texts, as an ordered decision list.

Simple statistics describe each text.  From labelled examples the learner
covers the bad texts one rule at a time: a rule grows by the threshold that
separates best, is pruned on examples it has not seen, and joins the list if
it stays precise.  The list becomes a Spark ``CASE`` expression, so it can be
read, stored and applied to any number of rows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bolspark.llm.words import text_column, word_chunks
from bolspark.session import read_table, written

#: Labelled texts that the learner sees, about.
TRAINING_ROWS = 20_000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
#: Measures the rules may test, as SQL over the counts.
MEASURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
}
_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[list(b"#*$%&|<>")] = 1


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts named in ``COUNTS`` for every row of ``docs(doc_id, text)``.

    Words are runs without ASCII white space.  ``n_repeat_words`` counts the
    words inside three-word windows that occur at least twice in the text,
    ``n_dup_lines`` the lines with a word that equal an earlier line.  A null
    text counts as empty: all zeros.
    """
    def measure(batches):
        for batch in batches:
            data, offsets = text_column(batch, "text")
            rows = []
            for a, b, words in word_chunks(batch, "text"):
                start, hashes = words.windows(3)
                bounds = np.searchsorted(start, words.first)
                for r in range(a, b):
                    raw = data[offsets[r]: offsets[r + 1]]
                    lines = [line for line in raw.tobytes().split(b"\n") if line.strip()]
                    own = hashes[bounds[r - a]: bounds[r - a + 1]]
                    order = np.argsort(own, kind="stable")
                    same = own[order][1:] == own[order][:-1]
                    again = np.zeros(len(own) + 3, bool)
                    for side in (order[1:][same], order[:-1][same]):
                        for k in range(3):
                            again[side + k] = True
                    seen = np.bincount(raw, minlength=256)
                    blank = seen[[9, 10, 11, 12, 13, 32]].sum()
                    rows.append((words.first[r - a + 1] - words.first[r - a], len(raw) - seen[128:192].sum() - blank,
                                 (seen * _SYMBOLS).sum(), len(lines) - len(set(lines)), again.sum(), len(lines),
                                 seen[65:91].sum()))
            columns = np.array(rows, np.int64).reshape(-1, len(COUNTS)).T
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", *COUNTS])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        measure, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


Rule = list[tuple[str, str, float]]


def _covers(rule: Rule, rows: dict[str, np.ndarray]) -> np.ndarray:
    tests = [rows[m] >= t if sign == ">=" else rows[m] <= t for m, sign, t in rule]
    return reduce(np.logical_and, tests, np.ones(len(next(iter(rows.values()))), bool))


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, most_tests: int = 3,
                least_cover: int = 5, seed: int = 7) -> list[Rule]:
    """Rules ``(measure, sign, threshold), ...`` that pick out ``bad`` rows, most useful first.

    Two thirds of the rows grow the rules, the rest prunes them and decides
    whether they are precise enough.  Without bad rows there are no rules.
    """
    grow = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left, rules = np.ones(len(bad), bool), []
    while (bad & grow & left).sum() >= least_cover:
        rule: Rule = []
        inside = grow & left
        while len(rule) < most_tests and (inside & ~bad).any():
            p, n = (inside & bad).sum(), (inside & ~bad).sum()
            best = (0.0, None)
            for name, values in rows.items():
                for t in np.unique(np.quantile(values[inside & bad], np.linspace(0, 1, 33))):
                    for sign in (">=", "<="):
                        hit = inside & (values >= t if sign == ">=" else values <= t)
                        p1, n1 = (hit & bad).sum(), (hit & ~bad).sum()
                        gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n))) if p1 else 0.0
                        if gain > best[0] + 1e-9:
                            best = gain, (name, sign, float(t))
            if best[1] is None:
                break
            rule.append(best[1])
            inside &= _covers([best[1]], rows)

        def worth(some: Rule) -> float:
            hit = _covers(some, rows) & ~grow & left
            return ((hit & bad).sum() - (hit & ~bad).sum()) / max(1, hit.sum())

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule.pop()
        hit = _covers(rule, rows) & left
        if not rule or (hit & bad).sum() < max(least_cover, precision * hit.sum()):
            break
        rules.append(rule)
        left &= ~hit
    return rules


def rules_expression(rules: list[Rule]) -> Column:
    """Number of the first rule that a row meets, from 1; null if none does."""
    tests = [reduce(lambda a, b: a & b, [F.expr(f"({MEASURES[m]}) {sign} {t!r}D") for m, sign, t in rule]) for rule in rules]
    whole = F.lit(None).cast("int")
    for number, test in reversed(list(enumerate(tests, 1))):
        whole = F.when(test, number).otherwise(whole)
    return whole


def judge_quality(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """``statistics`` with ``base_failed``, ``rule`` and ``kept`` added, by rules learned from ``labels(doc_id, quality)``.

    ``base_failed`` marks texts of under 50 words and texts that repeat more
    than half of their words; of the rest, those that meet a learned rule are
    not kept.  Quality 0 is bad; null labels are ignored.  About
    ``TRAINING_ROWS`` labelled rows, chosen by a hash of ``doc_id``, are used.
    Without labels only the base test applies.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    statistics = statistics.withColumn("base_failed", failed)
    labels = labels.where("quality is not null").select("doc_id", "quality")
    share = min(1.0, TRAINING_ROWS / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = (statistics.where(~failed).join(chosen, "doc_id").select("quality", *[F.expr(e).alias(m) for m, e in MEASURES.items()])
              .limit(2 * TRAINING_ROWS).collect())
    rules = []
    if sample:
        table = np.array([list(r) for r in sample], float)
        table = table[np.lexsort(table.T)]
        rules = learn_rules({m: table[:, k + 1] for k, m in enumerate(MEASURES)}, table[:, 0] == 0)
    return statistics.withColumn("rule", rules_expression(rules)).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics and verdict for every ``documents`` text, with rules learned from ``labels``.

    Columns: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, rule``.
    """
    statistics = written(text_statistics(read_table(spark, tables, "documents")), "text-statistics")
    return judge_quality(statistics, read_table(spark, tables, "labels")).select(
        "doc_id", *COUNTS[:5], "base_failed", "kept", "rule")
