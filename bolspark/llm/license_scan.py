"""Find licence notices in texts with an ordered list of signatures.

Signatures are regular expressions over the lower-case words of a text:
licence names, short forms such as ``gplv3``, SPDX identifiers, addresses of
licence texts, and sentences that stand in one licence only.  Words around a
name ("licensed under ..") make a finding surer.  A signature is tried only on
texts that contain its keyword.  Where detections overlap, one that lies
inside another gives way; of two equal places the earlier signature wins.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bolspark.session import read_table

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Phrases that are always reported, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Licences: label, keyword that a text must contain, and the name as a pattern over words.
LICENSES = [
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc0", "cc0", "cc0"),
    ("cc-by-nc-nd", "commons", "creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "commons", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "commons", "creative commons attribution non ?commercial"),
    ("cc-by-nd", "commons", "creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by-sa", "commons", "creative commons attribution share ?alike"),
    ("cc-by", "commons", "creative commons attribution"),
    ("cc0", "commons", "creative commons (?:cc0|zero)"),
    ("agpl", "affero", "(?:gnu )?affero general public licen[sc]e"),
    ("lgpl", "lesser", "(?:gnu )?(?:lesser|library) general public licen[sc]e"),
    ("gpl", "general", "(?:gnu )?general public licen[sc]e"),
    ("agpl", "agpl", "agpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("apache", "apache", "apache (?:software )?licen[sc]e"),
    ("mit", "mit", "mit licen[sc]e"),
    ("bsd", "bsd", "(?:[234] clause )?bsd(?: [234] clause)?(?: licen[sc]e)?"),
    ("mpl", "mozilla", "mozilla public licen[sc]e"),
    ("epl", "eclipse", "eclipse public licen[sc]e"),
    ("eupl", "union", "european union public licen[sc]e"),
    ("cddl", "development", "common development and distribution licen[sc]e"),
    ("isc", "isc", "isc licen[sc]e"),
    ("zlib", "zlib", "zlib licen[sc]e"),
    ("boost", "boost", "boost software licen[sc]e"),
    ("artistic", "artistic", "artistic licen[sc]e"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("ofl", "font", "(?:sil )?open font licen[sc]e"),
    ("odbl", "database", "open database licen[sc]e"),
    ("gfdl", "documentation", "(?:gnu )?free documentation licen[sc]e"),
    ("public-domain", "domain", "public domain"),
    ("reserved", "reserved", "(?:all|some) rights reserved"),
]
#: Short forms: label, keyword and pattern.
SHORT_FORMS = [
    *[(name, f"{name}{v}", f"{name}{v}") for name in ("gpl", "lgpl", "agpl") for v in ("v1", "v2", "v3", "2", "3")],
    ("apache", "apache", "apache v?[12] [01]"),
    ("apache", "apache2", "apache2"),
    ("apache", "asl", "asl 2 0"),
    ("mit", "mit", "mit licen[sc]ed"),
    ("mpl", "mpl", "mpl v?[12] [01]"),
    ("mpl", "mplv2", "mplv2"),
    ("epl", "epl", "epl v?[12] 0"),
    ("eupl", "eupl", "eupl"),
    ("cddl", "cddl", "cddl"),
    ("ofl", "ofl", "ofl 1 [01]"),
    ("odbl", "odbl", "odbl"),
    ("gfdl", "gfdl", "gfdl"),
]
#: SPDX identifiers, without the version at their end.
SPDX = [
    ("mit", "mit(?: 0)?"), ("apache", "apache"), ("bsd", "(?:0bsd|bsd [0-4] clause)"), ("gpl", "gpl"), ("lgpl", "lgpl"),
    ("agpl", "agpl"), ("mpl", "mpl"), ("epl", "epl"), ("eupl", "eupl"), ("cddl", "cddl"), ("isc", "isc"), ("zlib", "zlib"),
    ("boost", "bsl"), ("artistic", "artistic"), ("unlicense", "unlicense"), ("ofl", "ofl"), ("odbl", "odbl"), ("gfdl", "gfdl"),
    ("cc0", "cc0"), ("cc-by", "cc by"), ("cc-by-sa", "cc by sa"), ("cc-by-nd", "cc by nd"), ("cc-by-nc", "cc by nc"),
    ("cc-by-nc-sa", "cc by nc sa"), ("cc-by-nc-nd", "cc by nc nd"),
]
#: Addresses of licence texts: label, keyword and pattern.
ADDRESSES = [
    *[(f"cc-{kind.replace(' ', '-')}", "creativecommons", f"creativecommons org licen[sc]es {kind}")
      for kind in ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")],
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("apache", "apache", "apache org licenses license"),
    *[(name, "gnu", f"gnu org (?:licenses|copyleft) (?:old licenses )?{at}")
      for name, at in (("gpl", "gpl"), ("lgpl", "lgpl"), ("agpl", "agpl"), ("gfdl", "fdl"))],
    ("mit", "opensource", "opensource org licen[sc]es? mit"),
    ("bsd", "opensource", "opensource org licen[sc]es? bsd"),
    ("mpl", "mozilla", "mozilla org mpl"),
]
#: Sentences of licence texts and of the notices they ask for: label, the words that serve as keyword, and what may follow.
SENTENCES = [
    ("mit", "permission is hereby granted free of charge", ""),
    ("boost", "permission is hereby granted free of charge", " to any person or organization obtaining a copy"),
    ("ofl", "permission is hereby granted free of charge", " to any person obtaining a copy of the font software"),
    ("isc", "permission to use copy modify and", "(?: or)? distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution and use in source and binary forms", ""),
    ("apache", "you may not use this file except in compliance with the license", ""),
    ("zlib", "altered source versions must be plainly marked as such", ""),
    ("unlicense", "this is free and unencumbered software released into the public domain", ""),
    ("gpl", "this program is free software you can redistribute it and or modify it", ""),
    ("lgpl", "designed to work with the library by being compiled or linked with it", ""),
    ("agpl", "all users interacting with it remotely through a computer network", ""),
    ("mpl", "if a copy of the mpl was not distributed with this file", ""),
    ("epl", "this program and the accompanying materials are made available under", ""),
    ("artistic", "state the conditions under which a package may be copied", ""),
    ("gfdl", "permission is granted to copy distribute and or modify this document", ""),
    ("cc0", "waived all copyright and related or neighboring rights", ""),
]
#: Ways to refer to a licence, surest first: pattern around its name and confidence.
FORMS = [
    ("(?:is |are )?(?:dual )?licen[sc]ed under (?:the )?(?:terms of the )?{}", 1.0),
    ("(?:released|distributed|published|available|provided) under (?:the )?(?:terms of the )?{}", 0.9),
    ("subject to (?:the )?(?:terms of the )?{}", 0.9),
    ("under (?:a|an|the) {}", 0.8),
    ("{} (?:version |v)[0-9]+(?: [0-9]+)?", 0.8),
    ("{}", 0.6),
]


def signatures() -> list[tuple[int, str, str, str, str, float]]:
    """All signatures in order: number, label, keyword, the name within the pattern, pattern, confidence."""
    version = "(?: (?:version |v)?[0-9]+(?: [0-9]+)?)?"
    # An identifier may also stand further on in an expression such as "MIT OR Apache-2.0".
    tag = "spdx licen[sc]e identifier"
    rows = [(label, "spdx", name, f"{start}{name}{version}(?: only| or later)?", 1.0) for label, name in SPDX
            for start in (f"{tag} ", f"(?<=(?:{tag}) [a-z0-9 ]{{1,60}} )(?:or|and) ")]
    rows += [(label, start, start, start + rest, 1.0) for label, start, rest in SENTENCES]
    rows += [(label, keyword, pattern, pattern, 0.9) for label, keyword, pattern in ADDRESSES]
    rows += [(label, keyword, name, form.format(f"(?:{name})") + version, sure)
             for form, sure in FORMS for label, keyword, name in [*LICENSES, *SHORT_FORMS]]
    return [(number, label, keyword, f" (?:{name})", f" {pattern}(?= )", sure)
            for number, (label, keyword, name, pattern, sure) in enumerate(rows)]


def spaced_words(text: Column) -> Column:
    """Lower-case words with one space before, between and after; a single space without words."""
    low = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.regexp_replace(F.concat(F.lit(" "), low, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with licence findings added; ``docs`` needs ``doc_id`` and ``text``.

    New columns: ``n_words``; ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels`` for the places of ``PHRASES`` (word numbers from 0, null
    without a place); ``labels``, those labels and the signatures' together,
    sorted and joined by commas; ``score``, the confidence of the surest
    finding, 0 without one.  A null text has no words.  Columns of ``docs``
    named like the new ones are replaced.
    """
    new = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    docs = docs.drop(*new).withColumn("_row", F.xxhash64("doc_id", "text")).withColumn("_words", spaced_words(F.col("text")))
    found = _signature_findings(docs.select("_row", "_words"))
    words = F.col("_words")
    total = _spaces(words) - 1
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        has = words.contains(f" {phrase} ")
        counts.append(F.when(has, F.size(F.split(words, f" {phrase}(?= )")) - 1).otherwise(0))
        firsts.append(F.when(has, _spaces(F.substring_index(words, f" {phrase} ", 1))))
        lasts.append(F.when(has, total - _spaces(F.substring_index(words, f" {phrase} ", -1)) - len(phrase.split())))
        labels.append(F.when(has, F.lit(label)))
    base = F.array_compact(F.array(*labels))
    scanned = docs.select(
        *[c for c in docs.columns if c != "_words"], total.cast("long").alias("n_words"),
        sum(counts[1:], counts[0]).cast("long").alias("n_base"), F.least(*firsts).cast("long").alias("first_word"),
        F.greatest(*lasts).cast("long").alias("last_word"), F.sort_array(base).alias("_base"))
    every = F.sort_array(F.array_union("_base", F.coalesce("_labels", F.array().cast("array<string>"))))
    return scanned.join(found, "_row", "left").withColumns({
        "base_labels": F.array_join("_base", ","), "labels": F.array_join(every, ","),
        "score": F.greatest(F.coalesce("_sure", F.lit(0.0)), F.when(F.size("_base") > 0, 0.6).otherwise(0.0))}).drop(
        "_row", "_base", "_labels", "_sure")


def _matching(words: Column, rules: list[tuple[int, str, str, str, str, float]]) -> Column:
    """Numbers of the ``rules`` that match; a name's signatures are tried only where its keyword and the name itself stand.

    Every pattern is a literal, which Spark compiles once per task and not once per text.
    """
    names: dict[tuple[str, str], list[Column]] = {}
    for number, _, keyword, name, pattern, _ in rules:
        names.setdefault((keyword, name), []).append(F.when(words.rlike(pattern), F.lit(number)))
    none = F.array().cast("array<int>")
    keywords: dict[str, list[Column]] = {}
    for (keyword, name), tries in names.items():
        keywords.setdefault(keyword, []).append(F.when(words.rlike(name), F.array(*tries)).otherwise(none))
    return F.array_compact(F.concat(*[F.when(words.contains(f" {keyword} "), F.concat(*found)).otherwise(none)
                                      for keyword, found in keywords.items()]))


def _signature_findings(texts: DataFrame) -> DataFrame:
    """``_row, _labels, _sure`` from the signatures that hold in each text of ``texts(_row, _words)``."""
    rules = signatures()
    keywords = list(dict.fromkeys(r[2] for r in rules))
    listed = json.dumps([{"number": n, "label": label, "pattern": pattern, "sure": sure} for n, label, _, _, pattern, sure in rules])
    table = texts.sparkSession.range(1).select(F.explode(F.from_json(F.lit(listed), (
        "array<struct<number: int, label: string, pattern: string, sure: double>>"))).alias("_rule"))
    gated = texts.where(F.col("_words").rlike(f" (?:{'|'.join(keywords)}) "))
    tried = gated.select("_row", "_words", F.explode(_matching(F.col("_words"), rules)).alias("_number")).join(
        F.broadcast(table), F.col("_number") == F.col("_rule.number"))
    # Character places of all matches: what stands before a match, and the match, alternate.
    places = tried.select("_row", "_rule", F.posexplode(F.expr(
        "zip_with(split(_words, _rule.pattern), regexp_extract_all(_words, _rule.pattern, 0), "
        "(g, h) -> named_struct('gap', g, 'hit', h))"))
        .alias("_n", "_m")).select("_row", "_rule", "_n", F.length("_m.gap").alias("_gap"), F.length("_m.hit").alias("_hit"),
        F.col("_rule.number").alias("_number")).dropDuplicates(["_row", "_number", "_n"])  # repeated rows have the same places
    running = Window.partitionBy("_row", "_number").orderBy("_n")
    stop = F.sum(F.col("_gap") + F.coalesce("_hit", F.lit(0))).over(running)
    spans = places.withColumn("_stop", stop).where("_hit is not null").withColumn("_start", F.col("_stop") - F.col("_hit"))
    earlier = Window.partitionBy("_row").orderBy("_start", F.desc("_stop"), "_rule.number").rowsBetween(
        Window.unboundedPreceding, -1)
    kept = spans.withColumn("_reach", F.max("_stop").over(earlier)).where("_reach is null or _reach < _stop")
    return kept.groupBy("_row").agg(F.collect_set("_rule.label").alias("_labels"), F.max("_rule.sure").alias("_sure"))


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and labels of every ``documents`` text.

    Columns: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.
    """
    return scan_licenses(read_table(spark, tables, "documents").select("doc_id", "text")).drop("text")
