from pyspark.sql import Window
from pyspark.sql import functions as F

from bolspark.operators.indexing import positional_index, with_row_id
from bolspark.session import written as write


def test_positions_equal_row_number_on_skewed_groups(spark):
    # one hot group with a third of the rows, ties on the order key
    rows = [("hot", i // 2) for i in range(3000)] + [(f"g{i % 50}", i) for i in range(6000)]
    df = spark.createDataFrame(rows, "g string, o long")
    got = positional_index(df, ["g"], ["o"], num_partitions=16)
    w = Window.partitionBy("g").orderBy("o")
    want = df.withColumn("idx", (F.row_number().over(w) - 1).cast("long"))
    assert sorted(map(tuple, got.select("g", "o", "idx").collect())) == sorted(map(tuple, want.collect()))


def test_numbers_by_keys_alone(spark, tmp_path, monkeypatch):
    from bolspark.operators import indexing

    rows = [("hot" if i % 3 else None, i % 50, f"text {i}") for i in range(2000)] * 2
    spark.createDataFrame(rows, "g string, o long, text string").repartition(5).write.parquet(str(tmp_path / "t"))
    df = with_row_id(spark.read.parquet(str(tmp_path / "t")).where("o > 0"))
    sorted_columns = []
    monkeypatch.setattr(indexing, "written", lambda d, purpose: sorted_columns.append(d.columns) or write(d, purpose))
    got = positional_index(df, ["g"], ["o"], row_id=indexing.ROW_ID).collect()
    assert sorted_columns == [["g", "o", *indexing.ROW_ID]]
    assert sorted(r.text for r in got) == sorted(t for _, o, t in rows if o)
    for group in ("hot", None):
        assert [i for i, _ in sorted((r.idx, r.o) for r in got if r.g == group)] == list(range(sum(r.g == group for r in got)))
        orders = [o for _, o in sorted((r.idx, r.o) for r in got if r.g == group)]
        assert orders == sorted(orders)
    assert with_row_id(spark.range(3)).columns == ["id"]


def test_many_groups_fall_back_to_plain_join(spark, monkeypatch):
    from bolspark.operators import indexing, sizing

    # a row bound of 3 forces the offsets table (40 groups) off the broadcast path
    monkeypatch.setattr(indexing, "broadcast_if_small", lambda df: sizing.broadcast_if_small(df, max_rows=3))
    df = spark.range(200).select((F.col("id") % 40).alias("g"), (F.col("id") * 7 % 13).alias("o"), "id")
    got = {r["id"]: r["pos"] for r in positional_index(df, ["g"], ["o", "id"], name="pos").collect()}
    by_group = {}
    for r in sorted(df.collect(), key=lambda r: (r["g"], r["o"], r["id"])):
        by_group.setdefault(r["g"], []).append(r["id"])
    assert got == {i: p for ids in by_group.values() for p, i in enumerate(ids)}
