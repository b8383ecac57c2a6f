"""Main text of web pages, without what surrounds it.

All text of a host's pages, menus and articles alike, is compared as streams of
tokens.  A suffix array brings equal runs of tokens next to each other; a run
that stands on several distinct pages is taken for boilerplate.  The page's own
markup then corrects this: the text of its article stays though others repeat
it, and menus, forms, notices and the like go though no other page has them.
Text that markup leaves open keeps what no other page has.

Open text is what lies outside the article, in article elements that are mere
cards of a list, or in blocks of an article that are nothing but links.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bolspark.llm.words import word_chunks
from bolspark.operators.sizing import broadcast_if_small
from bolspark.session import read_table, written

#: Tokens that pages must share in a row to count as boilerplate.
SHARED_TOKENS = 8
#: Tokens in one suffix array, about; the pages of a larger host are dealt over several.
TOKENS_TOGETHER = 500_000
#: What markup says of a block: the page's own text, nothing certain, or what surrounds the page's text.
OWN, OPEN, AROUND = "+?-"

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|title|textarea|select)\b.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.I | re.S | re.X)
_MAIN = {"article", "main"}
_OUTSIDE = {"nav", "footer", "aside", "form", "button", "dialog"}
_BLOCKS = {"address", "article", "aside", "blockquote", "body", "dd", "div", "dl", "dt", "fieldset", "figcaption", "figure",
           "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre",
           "section", "table", "td", "th", "tr", "ul"}
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|
    cookies?|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|share|sidebar|social|sponsor\w*|subscribe)(?![a-z])""",
                    re.I | re.X)
_WHITE = re.compile(r"\s+")


def page_blocks(page: str) -> list[tuple[str, str]]:
    """All text blocks of a page with what markup says of each: first those that may be its own, then what surrounds them."""
    blocks: list[tuple[str, int, bool]] = []  # text, number of its article (0: outside), links only
    text: list[str] = []
    around: list[str] = []  # blocks of elements that are left out
    titled: set[int] = set()  # articles that hold the page's heading
    inside = articles = 0
    linked, plain = False, False
    skipped = ""  # the element being left out, and how many of its kind are open in it
    left_out: list[str] = []
    depth = at = 0

    def add(piece: str) -> None:
        nonlocal plain
        text.append(piece)
        plain = plain or not (linked or piece.isspace() or not piece)

    def taken(pieces: list[str]) -> str:
        block = _WHITE.sub(" ", html.unescape("".join(pieces))).strip()
        pieces.clear()
        return block

    def close() -> None:
        nonlocal linked, plain
        if block := taken(text):
            blocks.append((block, articles if inside else 0, not plain))
        linked = plain = False

    for tag in _MARKUP.finditer(page):
        if skipped:
            left_out.append(page[at:tag.start()])
        else:
            add(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        ends = bool(tag[2])
        if skipped:
            if name in _BLOCKS or name == skipped:
                around.append(taken(left_out))
            elif name == "br":
                left_out.append(" ")
            if name == skipped:
                depth += -1 if ends else 1
                skipped = skipped if depth else ""
            continue
        if name == "br":
            text.append(" ")
        elif name == "a":
            linked = not ends
        elif name in _BLOCKS:
            close()
        if not ends and (name in _OUTSIDE or (name == "header" and not inside)
                         or (name in _BLOCKS and name != "body" and _NAMED.search(tag[4]))):
            skipped, depth = name, 1
        elif name in _MAIN:
            articles += not ends and not inside
            inside = max(0, inside + (-1 if ends else 1))
        elif name == "h1" and inside:
            titled.add(articles)
    if skipped:
        around.append(taken([*left_out, page[at:]]))
    else:
        add(page[at:])
        close()
    own = titled or ({1} if articles == 1 else set())
    return [(OPEN if links or article not in own else OWN, block) for block, article, links in blocks] + [
        (AROUND, block) for block in around if block]


def suffix_ranks(tokens: np.ndarray, width: int) -> np.ndarray:
    """Rank of each suffix of ``tokens`` among all, by its first ``width`` tokens; equal ranks share them all.

    Prefix doubling: ranks by k tokens give ranks by up to 2k.
    """
    ranks, known = np.unique(tokens, return_inverse=True)[1].astype(np.int64), 1
    while known < width:
        step = min(known, width - known)
        after = np.zeros_like(ranks)
        after[:-step] = ranks[step:] + 1
        ranks, known = np.unique(ranks * (len(ranks) + 1) + after, return_inverse=True)[1].astype(np.int64), known + step
    return ranks


def _packed(blocks: list[tuple[str, str]]) -> bytes:
    """Blocks as few bytes: they hold no line break, and a page's text is written and shuffled."""
    return zlib.compress("\n".join(map("".join, blocks)).encode())


def _unpacked(packed: bytes) -> list[tuple[str, str]]:
    return [(line[0], line[1:]) for line in zlib.decompress(packed).decode().split("\n") if line]


def _stretches(blocks: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Neighbouring blocks of one kind joined: runs of tokens do not reach from one kind into another."""
    return [(kind, " ".join(block for _, block in some)) for kind, some in groupby(blocks, itemgetter(0))]


def _open_runs(table: pa.Table) -> dict[str, np.ndarray]:
    """Runs of tokens in the open text of ``table``'s pages, as found by one suffix array over all their text.

    Per run: ``_page``, ``_form``, its ``_place`` among the open tokens, its hash
    ``_run``, and if another page has it too, in text of any kind (``shared``).
    """
    texts, pages, forms, places = [], [], [], []
    contents = dict(zip(table.column("_form").to_pylist(), zip(table.column("_page").to_pylist(), table.column("_packed"))))
    for form, (page, packed) in contents.items():
        at = 0
        for kind, text in _stretches(_unpacked(packed.as_py())):
            texts.append(text)
            pages.append(page)
            forms.append(form)
            places.append(at if kind == OPEN else -1)
            at += (text.count(" ") + 1) * (kind == OPEN)
    tokens, starts, runs, stretches, within = [np.zeros(0, np.uint64)], [], [], [], []
    size = 0
    for first, _, chunk in word_chunks(pa.record_batch([pa.array(texts, pa.string())], ["text"]), "text"):
        start, run = chunk.windows(SHARED_TOKENS)
        stretch = np.searchsorted(chunk.first, start, "right") - 1
        tokens.append(chunk.hashes)
        starts.append(start + size)
        runs.append(run.view(np.int64))
        stretches.append(stretch + first)
        within.append(start - chunk.first[stretch])
        size += len(chunk.hashes)
    start, run, stretch, inside = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (starts, runs, stretches, within))
    page, form, place = (np.array(x, np.int64)[stretch] for x in (pages, forms, places))
    shared = np.zeros(len(start), bool)
    if len(start):
        ranks = suffix_ranks(np.concatenate(tokens), SHARED_TOKENS)[start]
        order = np.argsort(ranks, kind="stable")
        equal = np.flatnonzero(np.r_[True, np.diff(ranks[order]) != 0])
        several = np.minimum.reduceat(page[order], equal) != np.maximum.reduceat(page[order], equal)
        shared[order] = np.repeat(several, np.diff(np.r_[equal, len(order)]))
    is_open = place >= 0
    found = {"_page": page, "_form": form, "_place": place + inside, "_run": run, "shared": shared}
    return {name: values[is_open] for name, values in found.items()}


def _lone_runs(key: tuple, table: pa.Table) -> pa.Table:
    """Open runs that only one page of this suffix array has."""
    found = _open_runs(table)
    lone = ~found.pop("shared")
    return pa.table({"_host": pa.array([key[0].as_py()] * int(lone.sum()), pa.string())} | {n: v[lone] for n, v in found.items()})


def _all_runs(batches):
    """Every run of tokens of whole pages, by hash."""
    for batch in batches:
        for host, page, packed in zip(*(batch.column(n) for n in ("_host", "_page", "_packed"))):
            texts = pa.record_batch([pa.array([text for _, text in _stretches(_unpacked(packed.as_py()))], pa.string())], ["text"])
            for _, _, chunk in word_chunks(texts, "text"):
                runs = np.unique(chunk.windows(SHARED_TOKENS)[1].view(np.int64))
                yield pa.record_batch([pa.array([host.as_py()] * len(runs), pa.string()), pa.array(runs),
                                       pa.array(np.full(len(runs), page.as_py(), np.int64))], ["_host", "_run", "_page"])


def _found_elsewhere(dealt: DataFrame) -> DataFrame:
    """``_host, _form, _elsewhere``: places of open runs that only pages of the host's other suffix arrays repeat."""
    lone = written(dealt.groupBy("_host", "_part").applyInArrow(
        _lone_runs, "_host string, _page long, _form long, _place long, _run long"), "lone-runs")
    pages = dealt.select("_host", "_page", "_packed").mapInArrow(_all_runs, "_host string, _run long, _page long").groupBy(
        "_host", "_run").agg(F.min("_page").alias("_least"), F.max("_page").alias("_most"))
    return lone.join(pages, ["_host", "_run"]).where("_least <> _page or _most <> _page").groupBy("_host", "_form").agg(
        F.collect_set("_place").alias("_elsewhere"))


def _own_text(blocks: list[tuple[str, str]], shared: np.ndarray) -> str:
    """The page's own blocks, and open ones without the runs that begin at the places ``shared``, one line per block."""
    own = np.ones(sum(block.count(" ") + 1 for kind, block in blocks if kind == OPEN), bool)
    for k in range(SHARED_TOKENS):
        own[shared + k] = False
    at, texts = 0, []
    for kind, block in blocks:
        if kind == OPEN:
            words = block.split(" ")
            block = " ".join(w for w, keep in zip(words, own[at: at + len(words)]) if keep)
            at += len(words)
        if kind != AROUND:
            texts.append(block)
    return "\n".join(filter(None, texts))


def _page_texts(table: pa.Table) -> pa.Table:
    """``_row`` and ``text`` of the pages of one suffix array."""
    found = _open_runs(table)
    form, place = found["_form"][found["shared"]], found["_place"][found["shared"]]
    order = np.argsort(form, kind="stable")
    form, place = form[order], place[order]
    texts = []
    for of, packed, elsewhere in zip(*(table.column(n) for n in ("_form", "_packed", "_elsewhere"))):
        here = place[slice(*np.searchsorted(form, [of.as_py(), of.as_py() + 1]))]
        texts.append(_own_text(_unpacked(packed.as_py()), np.r_[here, np.array(elsewhere.as_py() or [], np.int64)]))
    return pa.table([table.column("_row"), pa.array(texts, pa.string())], ["_row", "text"])


def extract_text(pages: DataFrame, together: int = TOKENS_TOGETHER) -> DataFrame:
    """``pages(url, html, ...)`` without ``html``, with ``text`` and its length ``n_chars`` added.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a line break in page order.  A null page,
    or one without text of its own, has an empty text; an empty table gives an
    empty one.  Cut-off pages keep what they have.  Pages of a host with equal
    blocks count as one page, so repeated rows all keep their text.  Columns
    of ``pages`` named like the new ones are replaced, all others pass through.
    ``together`` bounds the tokens of one suffix array and changes no result.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in ("html", "text", "n_chars")]).alias("_row")
    pages = pages.select(row, F.lower(F.coalesce(F.regexp_extract("url", r"://([^/?#]*)", 1), F.lit(""))).alias("_host"), "html")

    def number(data: bytes) -> int:
        return int.from_bytes(hashlib.blake2b(data, digest_size=7).digest())

    def parse(batches):
        for batch in batches:
            pages = [page_blocks(page.as_py() or "") for page in batch.column("html")]
            packed = [_packed(blocks) for blocks in pages]
            own = ["\n".join(block for kind, block in blocks if kind != AROUND) for blocks in pages]
            yield pa.record_batch([
                batch.column("_row"), batch.column("_host"), pa.array([number(text.encode()) for text in own], pa.int64()),
                pa.array([number(p) for p in packed], pa.int64()),
                pa.array([any(kind == OPEN for kind, _ in blocks) for blocks in pages], pa.bool_()),
                pa.array([sum(block.count(" ") + 1 for _, block in blocks) for blocks in pages], pa.int64()),
                pa.array(packed, pa.binary())], schema.names)

    schema = T.StructType([pages.schema["_row"]]).add("_host", "string").add("_page", "long").add("_form", "long").add(
        "_open", "boolean").add("_tokens", "long").add("_packed", "binary")
    parsed = written(pages.mapInArrow(parse, schema), "page-blocks").select("*", F.col("_metadata.row_index").alias("_at"))
    large = written(parsed.groupBy("_host").agg(F.ceil(F.sum("_tokens") / together).alias("_parts"), F.max("_open").alias("_ask"))
                    .where("_parts > 1"), "large-hosts")
    # Dealt by position, so that many copies of a page do not meet in one task.
    dealt = parsed.join(broadcast_if_small(large), "_host", "left").withColumns({
        "_part": F.coalesce(F.expr("pmod(_at, _parts)"), F.lit(0)), "_ask": F.coalesce("_ask", F.lit(False))})
    columns = ["_row", "_host", "_part", "_form", "_page", "_packed"]
    asks = F.col("_ask") & F.col("_open")
    rows = dealt.where(~asks).select(*columns, F.lit(None).cast("array<bigint>").alias("_elsewhere")).unionByName(
        dealt.where(asks).join(_found_elsewhere(dealt.where("_ask")), ["_host", "_form"], "left").select(*columns, "_elsewhere"))
    texts = rows.groupBy("_host", "_part").applyInArrow(_page_texts, T.StructType([pages.schema["_row"]]).add("text", "string"))
    return texts.select("_row.*", "text", F.length("text").cast("long").alias("n_chars"))


def page_text_report(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every row of ``pages``.  Columns: ``page_id, url, text, n_chars``."""
    return extract_text(read_table(spark, tables, "pages").select("page_id", "url", "html"))
