"""Near-duplicate documents by Jaccard similarity of word shingles, without missing a pair.

The join finds every pair of texts whose shingle sets reach the similarity:

1. *Candidates.*  Two similar sets must share shingles among the smallest
   hashes of both, and among those, one of their rarest (prefix filtering,
   applied twice).  A shingle found in one set only can't start a match, so
   ordinary documents drop out here.  Texts with equal sets count once.
2. *Index.*  Candidates that share a rare shingle form families.  Within a
   family each set is a point: its shingles are hashed into groups and the
   group counts are the coordinates.  Points are packed into leaves with a
   bounding box, as in an R-tree.  The overlap of two sets is at most the sum
   of their smaller coordinates, so leaf pairs, then point pairs, whose bound
   is too low are skipped.
3. *Verification.*  Surviving pairs are compared shingle by shingle, in tasks
   that hold two leaves at most.

Links are reported per document as a component and a number of links, never
as all pairs of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bolspark.llm.components import connected_components
from bolspark.llm.words import list_array, mix, word_chunks
from bolspark.operators.sizing import broadcast_if_small
from bolspark.session import read_table, written

#: Coordinates of a point: shingles are hashed into so many groups.
GROUPS = 32
#: Shingles that one leaf of the index holds; larger families get more leaves.
LEAF_SHINGLES = 65_536


def shingle_sets(words, rows: int, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each row; fewer words than ``width`` make one shingle."""
    start, hashes = words.windows(width)
    bounds = np.searchsorted(start, words.first)
    for r in range(rows):
        n = words.first[r + 1] - words.first[r]
        if 0 < n < width:
            yield words.spans.hashes(words.first[r:r + 1], words.first[r + 1:r + 2])
        else:
            yield np.unique(hashes[bounds[r]: bounds[r + 1]])


def set_key(shingles: np.ndarray) -> int:
    """One 64-bit number for a whole set."""
    return int(np.bitwise_xor.reduce(mix(shingles * np.uint64(3) + np.uint64(1))) ^ shingles.sum()) if len(shingles) else 0


def _first_difference(n, percent: int):
    """Shingles of a set of ``n`` of which a similar set must share at least one."""
    return n - (n * percent + 99) // 100 + 1


def _shared(n, percent: int):
    """Shingles that two similar sets share among their sampled ones, ``n`` being the smaller size."""
    return (_first_difference(n, percent) + 1) // 2


def _sampled(n, percent: int):
    """Smallest hashes taken of a set of ``n``."""
    return _first_difference(n, percent) + _shared(n, percent) - 1


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, lower: bool = True) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for every row of ``docs(doc_id, text)``.

    Two documents are linked when ``100 * |A & B| >= percent * |A | B|`` for
    their sets of distinct ``width``-word shingles; ``component_id`` is the
    smallest ``doc_id`` reachable by links and ``n_links`` counts the
    document's direct partners.  A text with fewer words is one shingle.  A
    null text, or one without words, has an empty set and links with nothing.
    Other columns of ``docs`` are ignored; repeated rows are separate
    documents with equal sets; an empty table gives an empty result.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must lie above 50 and be at most 100")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sample(batches):
        seen: set[int] = set()
        for batch in batches:
            sizes, keys, samples = [], [], []
            for a, b, words in word_chunks(batch, "text", lower):
                for shingles in shingle_sets(words, b - a, width):
                    key = set_key(shingles)
                    sizes.append(len(shingles))
                    keys.append(key)
                    fresh = key not in seen and len(shingles) > 0
                    samples.append(shingles[: _sampled(len(shingles), percent)] if fresh else shingles[:0])
                    seen.add(key)
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                                   pa.array(np.array(keys, np.uint64).view(np.int64)), list_array(samples)],
                                  ["doc_id", "n_shingles", "set_key", "sample"])

    sets = written(docs.mapInArrow(sample, "doc_id long, n_shingles long, set_key long, sample array<long>"),
                   "shingle-sets")
    families = _families(sets, percent)
    classes = sets.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    members = families.join(classes, "set_key")
    links = written(_leaf_links(docs, members, width, percent, lower), "shingle-links")
    merged = connected_components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    linked = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    found = (classes.join(merged, F.col("doc_id") == F.col("node"), "left").drop("node")
             .join(linked, "doc_id", "left")
             .select("set_key", F.coalesce("component", "doc_id").alias("component"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    filled = F.col("n_shingles") > 0
    return sets.drop("sample").join(found, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(filled, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(filled, F.col("links")).otherwise(0).alias("n_links"))


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """``set_key, family``: sets that share a rare shingle, directly or through others."""
    sampled = sets.select("set_key", F.col("n_shingles").alias("n"), F.explode("sample").alias("shingle"))
    common = sampled.groupBy("shingle").agg(F.count("*").alias("uses")).where("uses > 1")
    n = "n_shingles" if "n" not in sampled.columns else "n"
    least = f"floor(({n} * {percent} + 99) / 100)"
    differ = "({0} - floor(({0} * {1} + 99) / 100) + 1)"
    first, first_least = differ.format("n", percent), differ.format(least, percent)
    taken = f"({first} + floor(({first} + 1) / 2) - 1)"
    rare = f"({taken} - floor(({first_least} + 1) / 2) + 1)"
    kept = (sampled.join(common, "shingle").groupBy("set_key", "n")
            .agg(F.sort_array(F.collect_set(F.struct("uses", "shingle"))).alias("shared"))
            .withColumn("wanted", F.expr(f"cast({rare} - ({taken} - size(shared)) as int)"))
            .where("wanted > 0")
            .select("set_key", F.explode(F.expr("slice(shared, 1, wanted)")).alias("s"))
            .select("set_key", "s.shingle"))
    kept = written(kept, "shingle-keys")
    hubs = kept.groupBy("shingle").agg(F.min("set_key").alias("hub"), F.max("set_key").alias("last")) \
        .where("hub < last").drop("last")
    edges = kept.join(hubs, "shingle").select(F.col("set_key").alias("a"), F.col("hub").alias("b")).distinct()
    return connected_components(edges, "shingle-families").withColumnsRenamed(
        {"node": "set_key", "component": "family"})


def _leaf_links(docs: DataFrame, members: DataFrame, width: int, percent: int, lower: bool) -> DataFrame:
    """``doc_id, root, links`` for the members of families, from leaf pairs whose boxes allow a match."""
    def points(batches):
        for batch in batches:
            keys, shingles, counts = [], [], []
            for a, b, words in word_chunks(batch, "text", lower):
                for s in shingle_sets(words, b - a, width):
                    keys.append(set_key(s))
                    shingles.append(s)
                    counts.append(np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS))
            out = pa.record_batch([batch.column("doc_id"), batch.column("family"), batch.column("copies"),
                                   list_array(shingles), list_array(counts)],
                                  ["doc_id", "family", "copies", "shingles", "point"])
            # Rows that share a doc_id but not the text belong to other sets.
            yield out.filter(pa.array(np.array(keys, np.uint64).view(np.int64) == batch.column("set_key").to_numpy()))

    texts = docs.join(broadcast_if_small(members.select("doc_id", "set_key", "family", "copies")), "doc_id")
    band = F.floor(F.log(F.size("shingles")) / (-np.log(percent / 100) * 1.001)) if percent < 100 else F.size("shingles")
    found = written(texts.mapInArrow(points, "doc_id long, family long, copies long, shingles array<long>, "
                                             "point array<long>").dropDuplicates(["doc_id", "family"])
                    .withColumn("band", band.cast("long")), "shingle-points")
    size = F.sum(F.size("shingles"))
    small = found.groupBy("family").agg(size.alias("all_shingles"))
    bands = found.groupBy("family", "band").agg(size.alias("band_shingles")).join(small, "family")
    # A family that fits one leaf is not cut into size bands.
    bands = bands.withColumn("one", F.col("all_shingles") <= LEAF_SHINGLES) \
        .withColumn("leaves", F.when(F.col("one"), 1).otherwise(F.ceil(F.col("band_shingles") / LEAF_SHINGLES)))
    placed = found.join(bands.select("family", "band", "one", "leaves"), ["family", "band"]) \
        .withColumn("leaf", F.expr("pmod(xxhash64(doc_id), leaves)")) \
        .withColumn("band", F.when(F.col("one"), 0).otherwise(F.col("band")))
    boxes = placed.groupBy("family", "band", "leaf", "one").agg(
        F.min(F.size("shingles")).alias("least"), F.array(*[F.max(F.col("point")[g]) for g in range(GROUPS)]).alias("box"))
    single = F.when(F.col("one"), F.expr("pmod(xxhash64(family), 4096)"))
    left = boxes.where("not one").select("family", F.explode(F.array("band", F.col("band") + 1)).alias("meet"),
                                         F.struct("band", "leaf").alias("x"), F.col("least").alias("lx"),
                                         F.col("box").alias("bx"))
    right = boxes.where("not one").select("family", F.col("band").alias("meet"), F.struct("band", "leaf").alias("y"),
                                          F.col("least").alias("ly"), F.col("box").alias("by"))
    bound = F.aggregate(F.zip_with("bx", "by", lambda p, q: F.least(p, q)), F.lit(0).cast("long"), lambda s, v: s + v)
    pairs = left.join(right, ["family", "meet"]).where("x.band < y.band or x.leaf <= y.leaf").where(
        bound * (100 + percent) >= (F.col("lx") + F.col("ly")) * percent)
    sides = pairs.select("family", F.xxhash64("family", "x", "y").alias("job"), F.explode(F.when(
        F.col("x") == F.col("y"), F.array(F.struct(F.lit(0).alias("side"), F.col("x").alias("at")))).otherwise(
        F.array(F.struct(F.lit(1).alias("side"), F.col("x").alias("at")),
                F.struct(F.lit(2).alias("side"), F.col("y").alias("at"))))).alias("s")) \
        .select("family", F.col("s.at.band").alias("band"), F.col("s.at.leaf").alias("leaf"), "job", "s.side")
    columns = ["job", "side", "family", "doc_id", "copies", "shingles", "point"]
    work = placed.where("one").select(single.alias("job"), F.lit(0).alias("side"), *columns[2:]).union(
        placed.where("not one").join(sides, ["family", "band", "leaf"]).select(*columns))

    def verify(table: pa.Table) -> pa.Table:
        return _linked(table, percent)

    return work.groupBy("job").applyInArrow(verify, "doc_id long, root long, links long")


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    array = column.combine_chunks()
    array = array if isinstance(array, pa.Array) else array.chunk(0)
    return array.flatten().to_numpy(zero_copy_only=False), np.diff(array.offsets.to_numpy())


def _linked(table: pa.Table, percent: int) -> pa.Table:
    """Links among the rows of one job: within a family, and from side 1 to side 2 or all to all (side 0)."""
    table = table.sort_by([("family", "ascending"), ("side", "ascending"), ("doc_id", "ascending")])
    family, side, doc, copies = (table.column(c).to_numpy() for c in ("family", "side", "doc_id", "copies"))
    flat, n = _lists(table.column("shingles"))
    point = _lists(table.column("point"))[0].reshape(-1, GROUPS)
    begin = np.concatenate([[0], np.cumsum(n)])
    names, number = np.unique(flat, return_inverse=True)
    marked = np.zeros(len(names) + 1, bool)
    root, links = np.arange(len(doc)), np.zeros(len(doc), np.int64)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    last = np.searchsorted(family, family, "right")
    for i in range(len(doc)):
        a, b = i + 1, last[i]
        if side[i]:
            a = i + int(np.searchsorted(side[i:b], 2)) if side[i] == 1 else b
        if a >= b:
            continue
        # 100 * overlap >= percent * union, with union = n_i + n_j - overlap.
        need = (n[i] + n[a:b]) * percent
        others = a + np.flatnonzero(np.minimum(point[i], point[a:b]).sum(1) * (100 + percent) >= need)
        if not len(others):
            continue
        marked[number[begin[i]: begin[i + 1]]] = True
        if len(others) * 4 > b - a:
            overlap = np.add.reduceat(marked[number[begin[a]: begin[b]]], begin[a:b] - begin[a], dtype=np.int64)[others - a]
        else:
            overlap = np.array([np.count_nonzero(marked[number[begin[j]: begin[j + 1]]]) for j in others])
        marked[number[begin[i]: begin[i + 1]]] = False
        for j in others[overlap * (100 + percent) >= (n[i] + n[others]) * percent]:
            links[i] += copies[j]
            links[j] += copies[i]
            x, y = find(i), find(j)
            root[max(x, y)] = min(x, y)
    tops = np.array([find(i) for i in range(len(doc))], np.int64)
    return pa.table({"doc_id": doc, "root": doc[tops], "links": links})


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Documents of the ``documents`` table that share 85 % of their 4-word shingles, as components.

    Columns: ``doc_id, n_shingles, component_id, n_links``.
    """
    return near_duplicates(read_table(spark, tables, "documents"), width=4, percent=85)
