"""Graph views of the marketplace: who trades with whom, and who reviews whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.exact import exact_sum, is_counted_sale
from marketlake.operators.graph import connected_components, core_groups, core_numbers, directed_triangles, pagerank
from marketlake.operators.keys import materialize
from marketlake.sources.tables import Shop


def trade_network_components(shop: Shop) -> DataFrame:
    """Users grouped into circles connected by purchases (buyer -- seller).

    Every id seen as a buyer or seller is a node, matched to a user or not.
    The component id is the smallest user id in the circle.  Sizes are written
    before they are joined back, so that adaptive execution sees how large they
    are and can split the giant component.
    """
    edges = shop.purchases.select(F.col("buyer_id").alias("src"), F.col("seller_id").alias("dst"))
    components = connected_components(edges)
    sizes = materialize(components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")), "component-sizes")
    return (components.join(sizes, "component")
            .select(F.col("node").alias("user_id"), F.col("component").alias("component_id"),
                    "component_size"))


def seller_reputation_rank(shop: Shop, damping: float = 0.85) -> DataFrame:
    """Link-analysis score of users over the review graph, weighted by rating.

    Reviews rated 1 to 5 between different users are edges reviewer ->
    reviewed with the rating as weight; scores sum to 1.
    """
    edges = (shop.reviews.where(F.col("rating").between(1, 5)
                                & (F.col("reviewer_id") != F.col("reviewed_id")))
             .select(F.col("reviewer_id").alias("src"), F.col("reviewed_id").alias("dst"),
                     F.col("rating").alias("weight")))
    return (pagerank(edges, damping=damping)
            .select(F.col("node").alias("user_id"), "score"))


def trading_circles(shop: Shop) -> DataFrame:
    """Three users who sold to each other in a circle: a to b, b to c and c to a.

    ``deals`` and ``amount`` cover all counted sales along the three steps.
    """
    sales = materialize(
        shop.purchases_once(shop.purchases.where(is_counted_sale() & (F.col("seller_id") != F.col("buyer_id"))))
        .groupBy("seller_id", "buyer_id").agg(F.count("*").alias("deals"), exact_sum("amount").alias("amount")), "sales-between")
    circles = materialize(directed_triangles(sales.select(F.col("seller_id").alias("src"), F.col("buyer_id").alias("dst"))), "circles")
    steps = circles.select("a", "b", "c", F.explode(F.array(
        F.struct(F.col("a").alias("seller_id"), F.col("b").alias("buyer_id")),
        F.struct(F.col("b").alias("seller_id"), F.col("c").alias("buyer_id")),
        F.struct(F.col("c").alias("seller_id"), F.col("a").alias("buyer_id")))).alias("s")).select("a", "b", "c", "s.*")
    return (steps.join(sales, ["seller_id", "buyer_id"])
            .groupBy(F.col("a").alias("user_a"), F.col("b").alias("user_b"), F.col("c").alias("user_c"))
            .agg(F.sum("deals").alias("deals"), exact_sum("amount").alias("amount")))


TRADING_CIRCLES_SQL = """
WITH sales AS (SELECT seller_id AS s, buyer_id AS b, count(*) AS n, sum(amount) AS amount FROM (SELECT DISTINCT * FROM purchases)
               WHERE status IN ('delivered', 'paid', 'shipped') AND seller_id != buyer_id GROUP BY ALL)
SELECT x.s AS user_a, y.s AS user_b, z.s AS user_c, CAST(x.n + y.n + z.n AS BIGINT) AS deals,
       CAST(CASE WHEN coalesce(x.amount, y.amount, z.amount) IS NOT NULL
                 THEN coalesce(x.amount, 0) + coalesce(y.amount, 0) + coalesce(z.amount, 0) END AS DECIMAL(20,2)) AS amount
FROM sales x JOIN sales y ON x.b = y.s JOIN sales z ON y.b = z.s AND z.b = x.s
WHERE x.s < y.s AND x.s < z.s
"""


def review_rings(shop: Shop) -> DataFrame:
    """How dense a group of mutual reviewers each user belongs to, and how many users are in it.

    ``density`` is the largest k for which the user lies in a set where everyone
    is linked by reviews to at least k others of the set.  ``ring_size`` counts
    the users of at least that density who are connected through one another.
    """
    links = materialize(shop.reviews.where("reviewer_id != reviewed_id").select(
        F.least("reviewer_id", "reviewed_id").alias("a"), F.greatest("reviewer_id", "reviewed_id").alias("b")).distinct(), "review-links")
    return core_groups(links, core_numbers(links)).select(F.col("node").alias("user_id"), "density", F.col("size").alias("ring_size"))
