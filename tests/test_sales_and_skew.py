"""Salted join equals the plain join; hot keys, salts and sketch estimates behave as promised."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tally.operators.skew import frequent_keys
from tally.plans import sales
from tally.sources.tables import distinct_by_key, read_table


def _small(spark):
    products = spark.createDataFrame(
        [("0", Decimal("10.00")), ("1", Decimal("20.00")), ("0-1", Decimal("1000.00")), ("2", None)], "product_id string, price decimal(18,2)"
    )
    rows = [(i, "0", i) for i in range(1, 5)] + [(5, "1", 5), (6, "9", 1), (7, None, 1), (8, "2", 3), (9, "1", None), (5, "1", 5)]
    s = spark.createDataFrame(rows, "order_id bigint, product_id string, num_pieces_sold int")
    return s, products


@pytest.mark.parametrize("top,factor", [(1, 2), (2, 7), (100, 101)])
def test_salted_join_on_fixture(spark, top, factor):
    s, p = _small(spark)
    joined = sales.salted_sales_join(s, p, top=top, factor=factor)
    got = sorted((r["order_id"], r["product_id"], r["price"]) for r in joined.collect())
    assert [g[0] for g in got] == [1, 2, 3, 4, 5, 8, 9]
    assert all(g[1] != "0-1" for g in got)
    avg = sales.skewed_avg_revenue(s, p, top=top, factor=factor).first()
    # (10+20+30+40+100) / 5 over rows with both price and pieces; 7 joined rows in all.
    assert avg["avg_revenue"] == pytest.approx(40.0) and avg["joined_cnt"] == 7


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_salted_join_equals_plain_join(spark, request, folder):
    d = request.getfixturevalue(folder)
    s, p = read_table(spark, d, "product_sales"), read_table(spark, d, "products")
    salted = sales.salted_sales_join(s, p, top=10, factor=13)
    plain = sales.distinct_sales(s).join(p.select("product_id", "price"), "product_id").select(salted.columns)
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(salted.collect(), key=key) == sorted(plain.collect(), key=key)


def test_salts_are_repeatable_and_spread(spark, sf001):
    s = read_table(spark, sf001, "product_sales")
    hot = sales.hot_product_ids(s)
    a = sales.salted_sales(s, hot)
    b = sales.salted_sales(s, hot)
    assert sorted(a.collect(), key=lambda r: r["order_id"]) == sorted(b.collect(), key=lambda r: r["order_id"])
    assert a.where((F.col("salt") < 0) | (F.col("salt") > 100)).isEmpty()
    assert a.where(~F.col("product_id").isin(hot) & (F.col("salt") != 0)).isEmpty()
    per = a.where(F.col("product_id") == hot[0]).groupBy("salt").count()
    total = a.where(F.col("product_id") == hot[0]).count()
    assert per.agg(F.max("count")).first()[0] <= max(0.03 * total, 60)


def test_hot_products_ties_and_order(spark):
    rows = [(1, "b"), (2, "a"), (3, "c"), (4, "c"), (5, None), (5, None), (6, "a"), (6, "a")]
    s = spark.createDataFrame(rows, "order_id bigint, product_id string")
    got = [(r["product_id"], r["sale_cnt"], r["rank_no"]) for r in sales.hot_products(s, top=2).orderBy("rank_no").collect()]
    assert got == [("a", 2, 1), ("c", 2, 2)]


def test_salted_dimension(spark):
    _, p = _small(spark)
    dim = sales.salted_product_dimension(p, ["0"], factor=5)
    assert dim.where(F.col("product_id") == "0").count() == 5
    assert dim.where(F.col("product_id") == "0-1").select("salt").collect()[0][0] == 0


def test_approx_hot_products_accuracy(spark, sf001):
    s = read_table(spark, sf001, "product_sales").where(F.col("product_id").isNotNull())
    exact = {r[0]: r[1] for r in s.groupBy("product_id").agg(F.count_distinct("order_id")).collect()}
    n = s.select("order_id").distinct().count()
    est = {r["product_id"]: r["est_cnt"] for r in sales.approx_hot_products(s).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in est and abs(est[p] - c) <= 0.01 * c
        if c < 0.005 * n:
            assert p not in est


@pytest.fixture(params=["broadcast", "shuffle"])
def join_way(spark, request):
    """Run a test with small dimensions broadcast, and with every join shuffled."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, before if request.param == "broadcast" else "-1")
    yield request.param
    spark.conf.set(key, before)


def test_external_week_matches_both_join_ways(spark, odd_dir, join_way):
    import duckdb

    from tally.plans import payments

    got = payments.external_week_matches(read_table(spark, odd_dir, "benefit_payments"))
    want = duckdb.sql(payments.EXTERNAL_WEEK_MATCHES_SQL.replace("benefit_payments", f"read_parquet('{odd_dir}/benefit_payments.parquet')")).fetchall()
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_frequent_keys(spark):
    # Made-up keys: "hot" has a fifth of the rows, 2,000 others have a few each.
    keys = spark.range(50_000).select(F.when(F.col("id") % 5 == 0, "hot").when(F.col("id") % 5 == 1, None).otherwise((F.col("id") % 2003).cast("string")).alias("key"))
    assert frequent_keys(keys, "key", 0.01) == ["hot"]
    assert frequent_keys(keys.where("key IS NULL"), "key", 0.01) == []


def test_copies_are_removed_alike_however_rows_are_dealt_out(spark, odd_dir):
    sold = read_table(spark, odd_dir, "product_sales").select("order_id", "product_id", "seller_id", "num_pieces_sold")
    sold = sold.union(sold.where("order_id % 3 = 0")).union(sold.limit(5).withColumn("seller_id", F.lit(None).cast("bigint")))
    by_product = distinct_by_key(sold, "product_sales", together=["product_id"])
    assert sorted(map(str, by_product.collect())) == sorted(map(str, distinct_by_key(sold, "product_sales").collect()))
    assert by_product.columns == sold.columns
