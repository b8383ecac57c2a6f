"""Operators that judge one text or page at a time, against plain Python and made-up cases."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from bolspark.llm import language_id, license_scan, page_text, quality_rules, url_filter

ODD = [None, "", " \n\t ", "one", "é 漢字 word", "same line\nsame line\n\nsame line", "a b c a b c", "x " * 5000]


def test_license_places(spark):
    texts = ["CC BY and cc-by, all rights\nreserved", "general public license", "cc bystander", "cc by cc by", *ODD]
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    got = {r.doc_id: r for r in license_scan.scan_licenses(rows).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(k, label) for phrase, label in license_scan.PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        at = [k for k, _ in places]
        assert (got[i].n_words, got[i].n_base) == (len(words), len(places))
        assert (got[i].first_word, got[i].last_word) == ((min(at), max(at)) if at else (None, None))
        assert got[i].base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, got[i].base_labels.split(","))) <= set(got[i].labels.split(","))


def test_longer_licence_name_wins(spark):
    rows = spark.createDataFrame([(1, "licensed under the MIT License"), (2, "GNU Lesser General Public Licence v3")],
                                 "doc_id long, text string")
    assert {r.doc_id: r.labels for r in license_scan.scan_licenses(rows).collect()} == {1: "mit", 2: "lgpl"}


def test_each_signature_finds_its_licence(spark):
    texts = {
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: Apache-2.0": "apache", "under GPLv3": "gpl",
        "SPDX-License-Identifier: Apache-2.0 OR MIT": "apache,mit", "the LGPLv2.1 holds": "lgpl", "(Apache-2.0)": "apache",
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0": "cc-by,cc-by-nc-sa", "Permission is hereby granted, free of charge": "mit",
        "Redistribution and use in source and binary forms, with or without": "bsd",
        "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa", "the gplv of a commit": ""}
    for label, start, rest in license_scan.SENTENCES:
        texts[start + rest.replace("(?: or)?", " or")] = label
    for label, _, pattern in license_scan.SHORT_FORMS:
        texts["see " + re.sub(r"\[(.)[^]]*\]", r"\1", pattern.replace("v?", ""))] = label
    for label, name in license_scan.SPDX:
        plain = name.replace("(?: 0)?", "").replace("(?:0bsd|bsd [0-4] clause)", "BSD-3-Clause")
        texts[f"x SPDX-License-Identifier: {plain}"] = ",".join(sorted({label} | ({"cc-by"} if "cc by" in name else set())))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.text: r.labels for r in license_scan.scan_licenses(rows).collect()} == texts


def test_repeated_rows_get_the_labels_of_one(spark):
    rows = spark.createDataFrame([(1, "this work is cc by nc sa 4.0 and nothing else")] * 3, "doc_id long, text string")
    assert [r.labels for r in license_scan.scan_licenses(rows).collect()] == ["cc-by,cc-by-nc-sa"] * 3


def test_text_statistics(spark):
    rng = random.Random(4)
    texts = ODD + [" ".join(rng.choices(["a", "b", "#c", "é\n", "D\n"], k=rng.randrange(60))) for _ in range(80)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in quality_rules.text_statistics(rows).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 1000 else set(range(len(words)))
        lines = [line for line in (text or "").split("\n") if line.strip()]
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))


def test_learned_rules_find_the_bad_rows():
    rng = np.random.default_rng(1)
    rows = {"symbol_share": rng.random(2000), "capital_share": rng.random(2000)}
    bad = (rows["symbol_share"] > 0.8) & (rows["capital_share"] < 0.5)
    rules = quality_rules.learn_rules(rows, bad)
    found = np.any([quality_rules._covers(rule, rows) for rule in rules], axis=0)
    assert (found & bad).sum() > 0.9 * bad.sum() and (found & ~bad).sum() < 0.05 * found.sum()
    assert quality_rules.learn_rules(rows, np.zeros(2000, bool)) == []


@pytest.mark.parametrize("url,host,path,rule,verdict", [
    ("https://Shop.COM/a?b", "shop.com", "/a", "com/", "allow"),
    ("http://example.com/en/x#y", "example.com", "/en/x", "example.com/en/", "block"),
    ("http://www.example.com/en/x", "www.example.com", "/en/x", "www.example.com/en/", "allow"),
    ("http://a.net/es/", "a.net", "/es/", "net/es/", "block"),
    ("http://telecom/", "telecom", "/", None, "allow"),
    ("no address", "", "", None, "allow"),
    (None, "", "", None, "allow"),
])
def test_address_rules(spark, url, host, path, rule, verdict):
    rows = spark.createDataFrame([(url, "own")], "url string, verdict string")
    r = url_filter.filter_addresses(rows).first()
    assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


def test_templates_learn_from_decided_addresses(spark):
    urls = [f"http://a.net/es/{i}/x" for i in range(40)] + [f"http://a.net/news/{i}/x" for i in range(40)]
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    assert url_filter.filter_addresses(rows, [("block", "net/es/"), ("allow", "net/news/1")]).where(
        "rule is null and verdict = 'block'").count() == 0


def test_poor_sections_of_a_host_are_blocked(spark):
    good, junk = "<p>" + "plain words " * 20 + "</p>", "<p>" + "bu%%% now*** " * 20 + "</p>"  # made-up pages
    sections = [("deals/today", junk), ("news/today", good), *[(f"part{k}", good) for k in range(40)]]
    pages = [(f"http://shop.example.org/{at}/item-{chr(97 + i % 26)}{chr(97 + i // 26)}/view", page, at)
             for at, page in sections for i in range(60)]
    pages.append(("http://shop.example.org/deals/today/unseen/view", None, "deals/today"))
    rows = spark.createDataFrame(pages, "url string, html string, section string")
    got = url_filter.filter_addresses(rows, poor=url_filter.poor_page(F.col("html"))).groupBy("section").agg(
        F.collect_set("verdict").alias("v"), F.count("*").alias("n")).collect()
    assert {r.section: (r.v, r.n) for r in got} == {at: (["block" if page is junk else "allow"], 60 + (page is junk)) for at, page in sections}


def test_template_rates_against_brute_force(spark):
    rng = random.Random(9)
    rows = []
    for _ in range(1500):  # made-up addresses; some sections are worse than others
        steps = [rng.choice("abc"), *[rng.choice(["x", "y", f"s{chr(97 + rng.randrange(26))}{rng.choice('klmnopq')}"])
                                      for _ in range(rng.randrange(0, 4))]]
        rows.append((f"http://{rng.choice(['p.', 'q.', ''])}site.org/" + "/".join(steps),
                     None if rng.random() < 0.2 else rng.random() < {"a": 0.9, "b": 0.5, "c": 0.1}[steps[0]]))
    rows += [(None, True), ("http://other.org", None)]
    paths = [(*(url.split("/")[2:3] if url else [""]), tuple(url.split("/")[3:]) if url else (), poor) for url, poor in rows]
    seen = {}
    for host, steps, _ in paths:
        for place, value in enumerate(steps):
            seen.setdefault((host, place), []).append(value)
    varies = {at for at, values in seen.items() if len(set(values)) > url_filter.VARIABLE_SHARE * (len(values) + url_filter.PRIOR_WEIGHT)}
    shaped = [(host, tuple("*" if (host, k) in varies else s for k, s in enumerate(steps)), poor) for host, steps, poor in paths]
    labels = {}
    for host, template, poor in shaped:
        for node in [("//", ".".join(host.split(".")[-2:])), *[(host, template[:k]) for k in range(len(template) + 1)]]:
            labels.setdefault(node, []).extend([] if poor is None else [poor])
    want = []
    for (url, _), (host, template, _) in zip(rows, shaped):
        rate = 0.5
        for depth, node in enumerate([("//", ".".join(host.split(".")[-2:])), *[(host, template[:k]) for k in range(len(template) + 1)]]):
            n, b = len(labels[node]), sum(labels[node])
            if n and (depth == 0 or abs(b / n - rate) > 2 * (rate * (1 - rate) / n) ** 0.5):
                rate = (b + url_filter.PRIOR_WEIGHT * rate) / (n + url_filter.PRIOR_WEIGHT)
        want.append((str(url), round(rate, 9), "block" if rate > 0.5 else "allow"))
    got = url_filter.filter_addresses(spark.createDataFrame(rows, "url string, bad boolean"), [], F.col("bad")).collect()
    assert sorted((str(r.url), round(r.block_rate, 9), r.verdict) for r in got) == sorted(want)
    assert {"block", "allow"} == {r.verdict for r in got}


def test_page_text(spark):
    page = ("<html><head><title>t</title><script>x<y</script></head><body><nav>Menu</nav><article><h1>A &amp; B</h1>"
            "<p>one\n  <b>two</b></p><aside>advert</aside><div class='comments'>me too</div></article><footer>f</footer>")
    rows = spark.createDataFrame([("http://h/1", page, "own"), (None, None, "own"), ("http://h/2", "", "own")],
                                 "url string, html string, text string")
    got = [(r.url, r.text, r.n_chars) for r in page_text.extract_text(rows).collect()]
    assert sorted(got, key=str) == sorted([("http://h/1", "A & B\none two", 13), (None, "", 0), ("http://h/2", "", 0)], key=str)


def test_text_shared_by_pages_of_a_host_goes(spark):
    shared = "welcome to our site where all good things are found"
    pages = [(f"http://h/{i}", f"<div>{shared}</div><div>own{i} words of page{i}</div>") for i in range(4)]
    got = page_text.extract_text(spark.createDataFrame(pages, "url string, html string")).collect()
    assert {r.url: r.text for r in got} == {f"http://h/{i}": f"own{i} words of page{i}" for i in range(4)}


def test_article_elements_do_not_decide_alone(spark):
    notice = "sign up today to get all our stories by mail"  # made-up pages
    pages = [(f"http://h/{i}", f"<div>the story{i} told</div><article>of another teaser{i}</article><article>{notice}</article>")
             for i in range(3)]
    got = page_text.extract_text(spark.createDataFrame(pages, "url string, html string")).collect()
    assert {r.url: r.text for r in got} == {f"http://h/{i}": f"the story{i} told\nof another teaser{i}" for i in range(3)}


def test_shared_text_is_found_on_large_hosts_and_equal_pages_count_once(spark):
    section = "this notice stands on just two pages of the whole large host"  # made-up pages
    own = {i: " ".join(f"w{i}x{k}" for k in range(9)) for i in range(1200)}
    pages = [(f"http://h/{i}", f"<p>{own[i]}</p>" + f"<p>{section}</p>" * (i in (3, 700))) for i in own]
    pages.append(("http://h/again", pages[5][1]))
    got = {r.url: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "url string, html string")).collect()}
    assert got == {f"http://h/{i}": text for i, text in own.items()} | {"http://h/again": own[5]}


def test_article_text_stays_however_many_pages_share_it(spark):
    closing = "all reports of this series are free to read for every member"  # made-up pages
    links = "<p><a href='/a'>more stories about the sea and the old town</a></p>"
    pages = [(f"http://h/{i}", f"<article><h1>t{i}</h1><p>story{i}</p>{links}<p>{closing}</p></article>") for i in range(40)]
    got = page_text.extract_text(spark.createDataFrame(pages, "url string, html string")).collect()
    assert {r.url: r.text for r in got} == {f"http://h/{i}": f"t{i}\nstory{i}\n{closing}" for i in range(40)}


@pytest.mark.parametrize("together", [10**6, 90])
def test_shared_runs_against_brute_force(spark, together):
    """Every run of a host's pages that another page has too is cut, whether or not the host fits one suffix array."""
    rng = random.Random(8)
    phrases = [[f"p{k}w{j}" for j in range(rng.randrange(6, 14))] for k in range(6)]  # made-up pages
    pages = []
    for i in range(60):
        blocks = [rng.choice(phrases) if rng.random() < 0.5 else [rng.choice("abcdefg") for _ in range(rng.randrange(1, 12))]
                  for _ in range(rng.randrange(0, 6))]
        pages.append((i, f"http://h{i % 3}/{i}", blocks))
    pages += [(100 + i, url, blocks) for i, url, blocks in pages[:5]]
    n = page_text.SHARED_TOKENS
    streams = {i: (url.split("/")[2], [w for b in blocks for w in b]) for i, url, blocks in pages}
    owners = {}
    for host, words in streams.values():
        for k in range(len(words) - n + 1):
            owners.setdefault((host, *words[k:k + n]), set()).add(tuple(words))
    want = {}
    for i, _, blocks in pages:
        host, words = streams[i]
        cut = {k + j for k in range(len(words) - n + 1) if len(owners[(host, *words[k:k + n])]) > 1 for j in range(n)}
        lines, at = [], 0
        for b in blocks:
            lines.append(" ".join(w for k, w in enumerate(b, at) if k not in cut))
            at += len(b)
        want[i] = "\n".join(filter(None, lines))
    rows = spark.createDataFrame([(i, url, "".join(f"<p>{' '.join(b)}</p>" for b in blocks), i) for i, url, blocks in pages],
                                 "page_id long, url string, html string, _page long")
    got = page_text.extract_text(rows, together).collect()
    assert {r.page_id: r.text for r in got} == want and all(r._page == r.page_id for r in got)


@pytest.mark.parametrize("together", [10**6, 20])
def test_all_text_of_a_host_is_compared(spark, together):
    """Open text goes if other pages have it in a footer or an article; these follow their own markup."""
    notice, lead = "all prices on this site are given without any tax", "the long bridge was closed again on monday after new storms"
    pages = {"a": (f"<article><h1>a</h1><p>{lead}</p></article><footer>{notice}</footer>", f"a\n{lead}"),  # made-up pages
             "b": (f"<p>{notice}</p><p>story b</p>", "story b"), "c": (f"<p>story c</p><p>{lead}</p>", "story c"),
             "d": ("<p>only this page says these nine words in a row</p>", "only this page says these nine words in a row"),
             "e": ("<nav>home<ul><li>news</ul></nav><article><p>story e</p></article><aside>left open", "story e")}
    rows = spark.createDataFrame([(f"http://h/{k}", page) for k, (page, _) in pages.items()], "url string, html string")
    got = {r.url[-1]: r.text for r in page_text.extract_text(rows, together).collect()}
    assert got == {k: text for k, (_, text) in pages.items()}


def test_language_of_held_out_texts(spark):
    rng = random.Random(6)
    letters = {"aa": "abcdefgh", "bb": "stuvwxyz", "cc": "अआइईउऊएऐ"}  # made-up languages

    def text(lang):
        return " ".join("".join(rng.choices(letters[lang], k=rng.randrange(2, 8))) for _ in range(60))

    known = [(i, text(lang), lang) for i in range(100) for lang in letters]
    network = language_id.train_language_network(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    new = [(i, text(lang), lang) for i in range(30) for lang in letters]
    got = language_id.identify_languages(spark.createDataFrame(new, "doc_id long, text string, lang string"), network).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.95 * len(new)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {(r.lang_pred, r.lang_score) for r in language_id.identify_languages(odd, network).collect()} == {("und", 0.0)}
    assert language_id.train_language_network(spark.createDataFrame([], "doc_id long, text string, lang string")) is None
