"""Product recommendations from what buyers of the same products bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedyard.operators.joins import fits_broadcast
from feedyard.session import stage
from feedyard.sources.tables import read_table


def product_similarity(baskets: DataFrame) -> DataFrame:
    """``product, other, similarity`` for products with common buyers, from ``basket, n``: sets of products and how many
    customers bought exactly these. The similarity is the common buyers over the root of both products' buyers multiplied."""
    buyers = stage(baskets.select("n", F.explode("basket").alias("product")).groupBy("product").agg(F.sum("n").alias("buyers")), "buyers")
    pairs = baskets.select("n", "basket", F.explode("basket").alias("product")).select(
        "n", "product", F.explode(F.filter("basket", lambda other: other > F.col("product"))).alias("other"))
    common = pairs.groupBy("product", "other").agg(F.sum("n").alias("common"))
    scored = common.join(buyers, "product").join(buyers.toDF("other", "other_buyers"), "other").withColumn(
        "similarity", F.col("common") / F.sqrt(F.col("buyers").cast("double") * F.col("other_buyers")))
    one_way = scored.select("product", "other", "similarity")
    return one_way.unionByName(one_way.select(F.col("other").alias("product"), F.col("product").alias("other"), "similarity"))


def recommend_products(txns: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` products that each customer hasn't bought, by their similarity to all those bought: ``custid, rank, product, score``.

    Customers who bought the same products get the same recommendations, so all work is done once per different
    basket. A customer's row count doesn't matter, only the products, which are as many as the shop sells at most.
    """
    spark = txns.sparkSession
    bought = txns.filter("custid IS NOT NULL AND product IS NOT NULL").groupBy("custid").agg(
        F.sort_array(F.collect_set("product")).alias("basket"))
    customers = stage(bought, "baskets-by-customer")
    baskets = stage(customers.groupBy("basket").agg(F.count("*").alias("n"), F.min("custid").alias("like")), "baskets")
    similar = stage(product_similarity(baskets), "similar-products")
    # What a customer has comes in once more, marked, so it drops out of the sums without a look at every basket.
    own = baskets.select(F.explode("basket").alias("product")).distinct()
    offered = stage(similar.withColumn("has", F.lit(False)).unionByName(
        own.select("product", F.col("product").alias("other"), F.lit(0.0).alias("similarity"), F.lit(True).alias("has"))), "offered-products")
    # Baskets are dealt out before they grow into offers; sums and ranks of a basket then stay in its task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if fits_broadcast(offered):
        dealt, whose, keys = baskets.repartition(tasks, "like"), ["like"], ["product"]
    else:
        # The offers of a product are sent to each task once, however many of its baskets have the product.
        numbered = baskets.withColumn("task", F.pmod(F.xxhash64("like"), F.lit(tasks)).cast("int"))
        wanted = numbered.select("task", F.explode("basket").alias("product")).distinct()
        offered = wanted.join(offered, "product").repartitionById(tasks, "task")
        dealt, whose, keys = numbered.repartitionById(tasks, "task"), ["task", "like"], ["task", "product"]
    owned = dealt.select(*whose, F.explode("basket").alias("product"))
    # Every product is offered, itself at least. A left join can broadcast the offers only, never the baskets.
    offers = owned.join(offered, keys, "left").groupBy(*whose, F.col("other").alias("product")).agg(
        F.round(F.sum("similarity"), 9).alias("score"), F.max("has").alias("has")).filter("score > 0 AND NOT has")
    best = W.partitionBy(*whose).orderBy(F.desc("score"), "product")
    ranked = stage(offers.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top), "recommendations")
    # Stored baskets are many times smaller than in memory, so Spark would broadcast too many.
    return customers.hint("merge").join(baskets.select("basket", "like"), "basket").join(ranked, "like").select("custid", "rank", "product", "score")


def retail_product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Five products for every customer of the transaction load."""
    return recommend_products(read_table(spark, folder, "retail_txns"))


RECOMMENDATIONS_SQL = """
WITH bought AS (SELECT DISTINCT custid, product FROM retail_txns WHERE custid IS NOT NULL AND product IS NOT NULL),
buyers AS (SELECT product, count(*) AS n FROM bought GROUP BY product),
alike AS (
  SELECT a.product AS p, b.product AS q, count(*) / sqrt(any_value(x.n)::DOUBLE * any_value(y.n)) AS similarity
  FROM bought a JOIN bought b ON a.custid = b.custid AND a.product <> b.product
  JOIN buyers x ON x.product = a.product JOIN buyers y ON y.product = b.product GROUP BY a.product, b.product),
scored AS (
  SELECT t.custid, s.q AS product, round(sum(s.similarity), 9) AS score FROM bought t JOIN alike s ON s.p = t.product
  WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.custid = t.custid AND o.product = s.q) GROUP BY t.custid, s.q)
SELECT custid, row_number() OVER (PARTITION BY custid ORDER BY score DESC, product)::INTEGER AS rank, product, score
FROM scored WHERE score > 0 QUALIFY rank <= 5
"""
