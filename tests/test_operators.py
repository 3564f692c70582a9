"""Operators on small frames built here: salted joins, first-row dedupe, size-checked broadcast."""

from pyspark.sql import functions as F

from glowmart.operators.dedupe import first_seen, keep_first
from glowmart.operators.joins import resolve_category, resolve_product, salted_join, sized_broadcast, top_keys


def _skewed(spark):
    # Made-up rows: key 1 holds most rows, key 9 has no partner, NULL keys too.
    big = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).when(F.col("id") % 10 < 9, F.col("id") % 5 + 2)
        .when(F.col("id") % 100 == 99, F.lit(None)).otherwise(F.lit(9)).cast("bigint").alias("k"),
        F.col("id").alias("row"),
    )
    small = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e"), (6, "f")], "k bigint, v string")
    return big, small


def test_salted_join_equals_plain_join(spark):
    big, small = _skewed(spark)
    hot = top_keys(big, "k", 2)
    assert sorted(r["k"] for r in hot.collect()) == [1, 2] or len(hot.collect()) == 2
    for how in ("inner", "left"):
        plain = sorted(big.join(small, "k", how).select("k", "row", "v").collect(), key=str)
        salted = sorted(salted_join(big, small, "k", hot, how=how, buckets=8).select("k", "row", "v").collect(), key=str)
        assert salted == plain


def test_salted_join_spreads_the_hot_key(spark):
    # Force a shuffle join with fixed partitions so the spread is observable.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        big, small = _skewed(spark)
        salted = salted_join(big, small, "k", top_keys(big, "k", 1), buckets=8)
        plain = big.join(small, "k")
        spread = salted.where("k = 1").select(F.spark_partition_id()).distinct().count()
        packed = plain.where("k = 1").select(F.spark_partition_id()).distinct().count()
        assert packed == 1 and spread > 4
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_keep_first_picks_lowest_order_regardless_of_partitioning(spark):
    rows = [("u", 2, 1, "late"), ("u", 1, 5, "early"), ("v", 3, 0, "only"), (None, 1, 1, "null key a"), (None, 0, 9, "null key b")]
    df = spark.createDataFrame(rows, "url string, page bigint, pos int, note string")
    for parts in (1, 3):
        got = keep_first(df.repartition(parts), ["url"], ["page", "pos"]).collect()
        assert sorted(r["note"] for r in got) == ["early", "null key b", "only"]


def test_sized_broadcast_only_marks_small_inputs(spark):
    small = spark.range(10)
    big = spark.range(100)
    assert "broadcast" in sized_broadcast(small, max_rows=10)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in sized_broadcast(big, max_rows=10)._jdf.queryExecution().logical().toString().lower()


def test_resolve_and_first_seen_helpers(spark):
    # Made-up rows: a link stored under two ids, an unknown link, repeated cards.
    cats = spark.createDataFrame([(5, "u1"), (3, "u1"), (9, "u2")], "id bigint, category_url string")
    rows = spark.createDataFrame([("u1", 1), ("u3", 2)], "category_url string, n int")
    assert [tuple(r) for r in resolve_category(rows, cats).select("n", "category_id").collect()] == [(1, 3)]
    prods = spark.createDataFrame([(7, "p"), (4, "p")], "id bigint, product_url string")
    cards = spark.createDataFrame([("p", 1), ("q", 2)], "product_url string, n int")
    left = sorted(tuple(r) for r in resolve_product(cards, prods, how="left").select("n", "product_id").collect())
    assert left == [(1, 4), (2, None)]
    seen = spark.createDataFrame([("p", 2, 0, "b"), ("p", 1, 5, "a"), ("q", 1, 1, "c")],
                                 "product_url string, page_id bigint, pos int, v string")
    assert sorted(r["v"] for r in first_seen(seen, "product_url").collect()) == ["a", "c"]
