"""Sales revenue over the skewed sales table, joined to products with salted hot keys.

One product can hold a tenth of all sales and the next 99 a further fifth.
The hot products are found once, their sales are spread over ``factor`` salts
by a hash of the order id, and the product rows are copied per salt, so the
join's largest task holds a small fraction of a hot product's sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.metrics import ratio_pct
from tally.operators.running import running_total, sum_sorted
from tally.operators.skew import (
    DEFAULT_FACTOR,
    DEFAULT_TOP,
    collect_hot_set,
    frequent_keys,
    heavy_hitters,
    hot_keys,
    replicate_hot_keys,
    salt_fact,
)
from tally.sources.tables import distinct_by_key, read_table


#: Products with at least this share of all sales are salted before a join.
BUSY_SHARE = 0.002


def distinct_sales(sales: DataFrame) -> DataFrame:
    """One row per order (extract copies removed), only the columns the revenue queries use."""
    return distinct_by_key(sales.select("order_id", "product_id", "num_pieces_sold"), "product_sales")


def hot_products(sales: DataFrame, top: int = DEFAULT_TOP) -> DataFrame:
    """The ``top`` products by distinct sales, ties broken by product id."""
    return hot_keys(sales, "product_id", top, distinct_on="order_id", name="sale_cnt").select("product_id", "sale_cnt", "rank_no")


def hot_product_ids(sales: DataFrame, top: int = DEFAULT_TOP) -> list[str]:
    """The hot product ids, brought to the driver (at most ``top``)."""
    return collect_hot_set(hot_products(sales, top), "product_id", top)


def busy_product_ids(sales: DataFrame, share: float = BUSY_SHARE) -> list[str]:
    """Products that would overload a join task, from sketches merged in one pass; no sale is shuffled to find them."""
    return collect_hot_set(approx_hot_products(sales, share), "product_id", round(2 / share))


def salted_product_dimension(products: DataFrame, hot: list[str], factor: int = DEFAULT_FACTOR) -> DataFrame:
    """Products with each hot product copied once per salt value."""
    return replicate_hot_keys(products.select("product_id", "price"), "product_id", hot, factor).select("product_id", "salt", "price")


def salted_sales(sales: DataFrame, hot: list[str], factor: int = DEFAULT_FACTOR) -> DataFrame:
    """Distinct sales tagged with a repeatable salt (hash of the order id) for hot products, else 0."""
    return salt_fact(distinct_sales(sales), "product_id", hot, ["order_id"], factor).select(
        "order_id", "product_id", "num_pieces_sold", "salt"
    )


def salted_sales_join(sales: DataFrame, products: DataFrame, top: int | None = None, factor: int = DEFAULT_FACTOR, hot: list[str] | None = None) -> DataFrame:
    """Sales joined to their product on the salted key: the rows of a plain inner join on ``product_id``.

    Copies of a sale have the same product and, since the salt hashes the
    order id, the same salt, so they meet in the same join partition; copies
    are removed after the join without another shuffle.  The busiest products
    are salted, or with ``top`` exactly that many; the result is the same.
    """
    if hot is None:
        hot = hot_product_ids(sales, top) if top else busy_product_ids(sales)
    s = salt_fact(sales.select("order_id", "product_id", "num_pieces_sold"), "product_id", hot, ["order_id"], factor)
    p = salted_product_dimension(products, hot, factor)
    joined = s.join(p, ["product_id", "salt"]).select("order_id", "product_id", "salt", "num_pieces_sold", "price")
    return joined.distinct().select("order_id", "product_id", "num_pieces_sold", "price")


def skewed_avg_revenue(sales: DataFrame, products: DataFrame, top: int | None = None, factor: int = DEFAULT_FACTOR) -> DataFrame:
    """Mean of price times pieces over all joined sales, and the number of joined sales."""
    joined = salted_sales_join(sales, products, top, factor)
    revenue = F.col("price") * F.col("num_pieces_sold")
    # Exact decimal sum, divided in double: a decimal average would round at 6 places first.
    return joined.agg(
        (F.sum(revenue).cast("double") / F.count(revenue)).alias("avg_revenue"),
        F.count(F.lit(1)).alias("joined_cnt"),
    )


def product_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: joined sales, pieces sold and revenue (NULL when the price is unknown).

    Sales are summed per product before they meet the price, so the join has one row per product on either side.
    """
    sold = distinct_sales(sales).where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sale_cnt"), F.sum("num_pieces_sold").cast("bigint").alias("pieces")
    )
    revenue = F.col("price") * F.col("pieces").cast("decimal(19,0)")
    joined = sold.join(products.select("product_id", "price"), "product_id")
    return joined.select("product_id", "sale_cnt", "pieces", revenue.cast("decimal(38,2)").alias("revenue"))


def product_top_sellers(sales: DataFrame, products: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` sellers of every product by pieces sold, with their share of all pieces and the product's name.

    Sales of most products are dealt out once, by product: copies, sums and
    ranks are then found where the rows are.  Sales of the busiest products
    stay spread by order and then by seller, and every task passes on only the
    best ``top`` of each, so no task gets all sales or sellers of such a
    product.  Ties go to the smaller ``seller_id``; products missing from
    ``products`` have no name.
    """
    kept = sales.where(F.col("product_id").isNotNull() & F.col("num_pieces_sold").isNotNull())
    kept = kept.select("product_id", "seller_id", "order_id", "num_pieces_sold")
    busy = F.col("product_id").isin(frequent_keys(kept, "product_id", BUSY_SHARE))
    best = Window.partitionBy("product_id").orderBy(F.desc("pieces"), "seller_id")
    rank = F.row_number().over(best).alias("seller_rank")

    others = distinct_by_key(kept.where(~busy), "product_sales", together=["product_id"])
    others = sum_sorted(others, ["product_id", "seller_id"], "order_id", F.col("num_pieces_sold"), "pieces")
    total = F.sum("pieces").over(best.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total")
    best_others = others.select("*", total, rank).where(F.col("seller_rank") <= top).drop("seller_rank")

    busiest = distinct_by_key(kept.where(busy), "product_sales").groupBy("product_id", "seller_id").agg(F.sum("num_pieces_sold").alias("pieces"))
    # One row per busy product, of which there are at most 2 / BUSY_SHARE however many sales there are.
    totals = F.broadcast(busiest.groupBy("product_id").agg(F.sum("pieces").alias("total")))

    sellers = best_others.unionByName(busiest.join(totals, "product_id"))
    ranked = sellers.select("*", rank).where(F.col("seller_rank") <= top)
    named = ranked.join(products.select("product_id", "product_name"), "product_id", "left")
    return named.select("product_id", "seller_rank", "product_name", "seller_id", "pieces", ratio_pct("pieces", "total").alias("share_pct"))


def product_revenue_classes(revenue: DataFrame) -> DataFrame:
    """Products ranked by revenue, with the running total and an A, B or C class by the share that better ones bring.

    A products start below 80% of all revenue, B products below 95%; products without revenue above zero are left out.
    ``revenue`` is the result of ``product_revenue``.
    """
    earning = revenue.where(F.col("revenue") > 0).select("product_id", "revenue")
    ranked = running_total(earning, "revenue", [F.desc("revenue"), F.asc("product_id")], "revenue_rank", "running_revenue", "total")
    before = F.col("running_revenue") - F.col("revenue")
    grade = F.when(before * 5 < F.col("total") * 4, F.lit("A")).when(before * 20 < F.col("total") * 19, F.lit("B")).otherwise(F.lit("C"))
    return ranked.select("product_id", "revenue", "revenue_rank", "running_revenue", grade.alias("revenue_class"))


def approx_hot_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least about ``share`` of all distinct sales and their estimated sales, in one pass."""
    return heavy_hitters(sales, "product_id", "order_id", share)


# ---------------------------------------------------------------- jobs


def run_hot_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``hot_products`` over the raw tables in ``tables_dir``."""
    return hot_products(read_table(spark, tables_dir, "product_sales"))


def run_salted_product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``salted_product_dimension`` over the raw tables in ``tables_dir``."""
    hot = hot_product_ids(read_table(spark, tables_dir, "product_sales"))
    return salted_product_dimension(read_table(spark, tables_dir, "products"), hot)


def run_salted_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``salted_sales`` over the raw tables in ``tables_dir``."""
    sales = read_table(spark, tables_dir, "product_sales")
    return salted_sales(sales, hot_product_ids(sales))


def run_salted_sales_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``salted_sales_join`` over the raw tables in ``tables_dir``."""
    return salted_sales_join(read_table(spark, tables_dir, "product_sales"), read_table(spark, tables_dir, "products"))


def run_skewed_avg_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``skewed_avg_revenue`` over the raw tables in ``tables_dir``."""
    return skewed_avg_revenue(read_table(spark, tables_dir, "product_sales"), read_table(spark, tables_dir, "products"))


def run_product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``product_revenue`` over the raw tables in ``tables_dir``."""
    return product_revenue(read_table(spark, tables_dir, "product_sales"), read_table(spark, tables_dir, "products"))


def run_product_revenue_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All products by revenue, classed by the share of total revenue that higher-ranked ones bring."""
    return product_revenue_classes(run_product_revenue(spark, tables_dir))


def run_product_top_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best sellers of every product by pieces sold, with their share."""
    return product_top_sellers(read_table(spark, tables_dir, "product_sales"), read_table(spark, tables_dir, "products"))


def run_approx_hot_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``approx_hot_products`` over the raw tables in ``tables_dir``."""
    return approx_hot_products(read_table(spark, tables_dir, "product_sales"))


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

HOT_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, CAST(count(DISTINCT order_id) AS BIGINT) AS sale_cnt FROM product_sales
           WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT product_id, sale_cnt, CAST(rank_no AS INTEGER) AS rank_no FROM (
  SELECT *, row_number() OVER (ORDER BY sale_cnt DESC, product_id) AS rank_no FROM c) WHERE rank_no <= 100
"""

SALTED_SALES_JOIN_SQL = """
SELECT s.order_id, s.product_id, s.num_pieces_sold, p.price
FROM (SELECT DISTINCT order_id, product_id, num_pieces_sold FROM product_sales) s JOIN products p ON p.product_id = s.product_id
"""

SKEWED_AVG_REVENUE_SQL = """
SELECT CAST(avg(p.price * s.num_pieces_sold) AS DOUBLE) AS avg_revenue, CAST(count(*) AS BIGINT) AS joined_cnt
FROM (SELECT DISTINCT order_id, product_id, num_pieces_sold FROM product_sales) s JOIN products p ON p.product_id = s.product_id
"""

PRODUCT_REVENUE_SQL = """
SELECT s.product_id, CAST(count(*) AS BIGINT) AS sale_cnt, CAST(sum(s.num_pieces_sold) AS BIGINT) AS pieces,
  CAST(sum(p.price * s.num_pieces_sold) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT order_id, product_id, num_pieces_sold FROM product_sales) s JOIN products p ON p.product_id = s.product_id
GROUP BY s.product_id
"""

SALTED_PRODUCT_DIMENSION_SQL = f"""
WITH hot AS (SELECT product_id FROM ({HOT_PRODUCTS_SQL}))
SELECT product_id, CAST(salt AS INTEGER) AS salt, price
FROM (SELECT p.product_id, p.price, unnest(range(101)) AS salt FROM products p JOIN hot h ON h.product_id = p.product_id)
UNION ALL
SELECT product_id, 0, price FROM products WHERE product_id NOT IN (SELECT product_id FROM hot)
"""

STREAM_PRODUCT_PIECE_COUNTS_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS sale_cnt, CAST(sum(num_pieces_sold) AS BIGINT) AS pieces
FROM (SELECT DISTINCT order_id, product_id, num_pieces_sold FROM product_sales WHERE product_id IS NOT NULL)
GROUP BY product_id
"""

PRODUCT_TOP_SELLERS_SQL = """
WITH s AS (SELECT product_id, seller_id, sum(num_pieces_sold) AS pieces
           FROM (SELECT DISTINCT order_id, product_id, seller_id, num_pieces_sold FROM product_sales)
           WHERE product_id IS NOT NULL AND num_pieces_sold IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(pieces) OVER (PARTITION BY product_id) AS total,
        row_number() OVER (PARTITION BY product_id ORDER BY pieces DESC, seller_id) AS seller_rank FROM s)
SELECT r.product_id, CAST(seller_rank AS INTEGER) AS seller_rank, product_name, seller_id, CAST(pieces AS BIGINT) AS pieces,
  CASE WHEN total <> 0 THEN CAST((20000 * pieces + total) // (2 * total) / 100.0 AS DECIMAL(20,2)) END AS share_pct
FROM r LEFT JOIN products p ON p.product_id = r.product_id WHERE seller_rank <= 3
"""
