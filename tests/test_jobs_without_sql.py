"""Jobs whose result SQL cannot state: checked by brute force, round trips or accuracy."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.operators.graph import connected_components, pagerank
from marketlake.operators.keys import consecutive_ids
from marketlake.operators.ranking import group_medians, prior_max
from marketlake.operators.similarity import jaccard_pairs, word_sets
from tests.conftest import data_dir


def _parquet(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir(folder)}/{name}.parquet")


def test_connected_components_match_union_find(spark):
    edges = _parquet("sf0.001", "purchases")[["buyer_id", "seller_id"]].dropna()
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges.itertuples(index=False):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {n: find(n) for n in parent}
    got = {r["user_id"]: (r["component_id"], r["component_size"])
           for r in jobs.trade_network_components(spark, data_dir("sf0.001")).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    sizes = pd.Series(want).value_counts()
    assert all(v[1] == sizes[v[0]] for v in got.values())


def test_connected_components_two_islands(spark):
    edges = spark.createDataFrame([(5, 3), (3, 9), (9, 5), (7, 8), (4, 4)], "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {3: 3, 5: 3, 9: 3, 7: 7, 8: 7, 4: 4}


def test_pagerank_matches_dense_solution(spark):
    reviews = _parquet("sf0.001", "reviews")
    r = reviews[(reviews.rating.between(1, 5)) & (reviews.reviewer_id != reviews.reviewed_id)]
    nodes = sorted(set(r.reviewer_id) | set(r.reviewed_id))
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, x in r[["reviewer_id", "reviewed_id", "rating"]].itertuples(index=False):
        w[idx[a], idx[b]] += x
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    dangling = out == 0
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        s_new = 0.15 / n + 0.85 * (s @ p + s[dangling].sum() / n)
        if np.abs(s_new - s).max() < 1e-15:
            break
        s = s_new
    got = {row["user_id"]: row["score"]
           for row in jobs.seller_reputation_rank(spark, data_dir("sf0.001")).collect()}
    assert len(got) == n
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    assert max(abs(got[k] - s[idx[k]]) / s[idx[k]] for k in nodes) < 1e-4


def test_pagerank_handles_dangling_nodes(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (1, 3, 3.0)],
                                  "src long, dst long, weight double")
    got = {r["node"]: r["score"] for r in pagerank(edges).collect()}
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    assert got[3] > got[2] > got[1]


def test_consecutive_ids_have_no_gaps(spark):
    df = spark.range(0, 5000, 7).withColumnRenamed("id", "k").repartition(13)
    out = consecutive_ids(df, "k", start=100, key="n", partitions=5).orderBy("k").collect()
    assert [r["n"] for r in out] == list(range(101, 101 + len(out)))


def test_consecutive_ids_fail_beyond_64_bits(spark):
    df = spark.range(3).withColumnRenamed("id", "k")
    with pytest.raises(Exception):
        consecutive_ids(df, "k", start=(1 << 63) - 2).collect()


def test_assign_keys_continue_after_stored_maximum(spark):
    root = data_dir("sf0.01")
    got = jobs.assign_keys(spark, root).orderBy("line_no").collect()
    top = int(_parquet("sf0.01", "users").user_id.max())
    assert [r["user_id"] for r in got] == list(range(top + 1, top + 1 + len(got)))


def test_group_medians_match_pandas(spark):
    rows = [("a", float(v)) for v in [5, 1, 3]] + [("b", float(v)) for v in [4, 2, 8, 6]] + \
           [(None, 7.0), ("c", None)]
    df = spark.createDataFrame(rows * 1, "g string, v double")
    got = {r["g"]: r["m"] for r in group_medians(df, ["g"], "v", "m", partitions=3).collect()}
    assert got == {"a": 3.0, "b": 5.0, None: 7.0}


def test_prior_max_uses_strictly_earlier_rows(spark):
    df = spark.createDataFrame([(1, 10), (2, 5), (2, 30), (3, 1), (4, 2)], "t int, v int")
    got = {(r["t"], r["v"]): r["m"] for r in prior_max(df, "t", "v", "m", partitions=2).collect()}
    assert got == {(1, 10): None, (2, 5): 10, (2, 30): 10, (3, 1): 30, (4, 2): 30}


def test_similar_pairs_match_brute_force(spark):
    # made-up listing titles with near copies for the test
    titles = ["Gold Coin 1901 rare mint", "gold coin 1901 RARE mint", "Gold coin 1901 rare",
              "Silver Spoon set", "silver  spoon set", "Old map", "Gold Coin 1901 rare mint box",
              "", None]
    rows = [(i, 1 if i < 7 else 2, t) for i, t in enumerate(titles)]
    df = spark.createDataFrame(rows, "product_id long, seller_id long, title string")
    sets = word_sets(df.where("title IS NOT NULL"), "product_id", "title").join(
        df.select("product_id", "seller_id"), "product_id")
    got = {(r["a"], r["b"]): r["similarity"] for r in jaccard_pairs(sets, "product_id", "seller_id").collect()}
    want = {}
    for i, ti in enumerate(titles):
        for j, tj in enumerate(titles):
            if i < j and ti and tj and rows[i][1] == rows[j][1]:
                a, b = set(ti.lower().split()), set(tj.lower().split())
                if a and b and 5 * len(a & b) >= 4 * len(a | b):
                    want[(i, j)] = len(a & b) / len(a | b)
    assert got == pytest.approx(want)


def test_similar_listing_pairs_sf01_brute_force(spark):
    products = _parquet("sf0.1", "products")[["product_id", "seller_id", "title"]].dropna()
    products["s"] = products.title.map(lambda t: frozenset(t.lower().split()))
    products = products[products.s.map(len) > 0]
    want = set()
    for _, g in products.groupby("seller_id"):
        items = list(zip(g.product_id, g.s))
        for x in range(len(items)):
            for y in range(x + 1, len(items)):
                (a, sa), (b, sb) = items[x], items[y]
                if 5 * len(sa & sb) >= 4 * len(sa | sb):
                    want.add((min(a, b), max(a, b)))
    got = {(r["product_a"], r["product_b"])
           for r in jobs.similar_listing_pairs(spark, data_dir("sf0.1")).collect()}
    assert got == want


def test_approx_jobs_within_error(spark):
    root = data_dir("sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW purchases AS SELECT * FROM read_parquet('{root}/purchases.parquet')")
    exact = dict(((m, (b, s)) for m, b, s in con.execute(
        "SELECT strftime(created_at, '%Y-%m'), count(DISTINCT buyer_id), count(DISTINCT seller_id) "
        "FROM purchases WHERE status IN ('delivered', 'paid', 'shipped') GROUP BY 1").fetchall()))
    for r in jobs.approx_monthly_unique_buyers(spark, root).collect():
        b, s = exact[r["month"]]
        assert abs(r["approx_buyers"] - b) <= 0.05 * b and abs(r["approx_sellers"] - s) <= 0.05 * s
    shares = dict(con.execute(
        "SELECT seller_id, count(*) / sum(count(*)) OVER () FROM "
        "(SELECT DISTINCT * FROM purchases WHERE status IN ('delivered', 'paid', 'shipped')) "
        "GROUP BY 1").fetchall())
    got = {r["seller_id"]: r["share"] for r in jobs.approx_heavy_sellers(spark, root).collect()}
    assert {k for k, v in shares.items() if v >= 0.01} <= set(got)
    assert all(shares[k] >= 0.009 and abs(shares[k] - v) <= 0.001 for k, v in got.items())


def test_price_quantiles_rank_rule(spark):
    root = data_dir("sf0.01")
    products = _parquet("sf0.01", "products")
    active = products[products.status == "active"]
    for r in jobs.approx_category_price_quantiles(spark, root).collect():
        prices = sorted(float(p) for p in active[active.category == r["category"]].price) \
            if r["category"] is not None else sorted(float(p) for p in active[active.category.isna()].price)
        n = len(prices)
        assert r["listings"] == n
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, p in enumerate(prices) if p == r["price"]]
        assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * n + 1


def test_sample_is_reproducible_and_sized(spark):
    root = data_dir("sf0.1")
    a = jobs.stratified_purchase_sample(spark, root)
    ids_a = sorted(r[0] for r in a.select("purchase_id").collect())
    ids_b = sorted(r[0] for r in jobs.stratified_purchase_sample(spark, root).select("purchase_id").collect())
    assert ids_a == ids_b and len(ids_a) == len(set(ids_a))
    purchases = _parquet("sf0.1", "purchases").drop_duplicates()
    kept = a.groupBy("status").count().collect()
    sizes = purchases.status.value_counts(dropna=False)
    for r in kept:
        n = sizes[r["status"]] if r["status"] is not None else purchases.status.isna().sum()
        assert abs(r["count"] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_negative_review_model_auc(spark):
    scored = jobs.negative_review_model(spark, data_dir("sf0.01"))
    assert scored.where("review_id % 5 <> 0").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double")))
    assert auc >= 0.75


def test_listing_price_model_error(spark):
    scored = jobs.listing_price_model(spark, data_dir("sf0.01"))
    err = scored.select(F.median(F.abs(F.log("predicted") - F.log(F.col("price").cast("double"))))).first()[0]
    assert scored.where("predicted <= 0").count() == 0
    assert err <= 0.65


def test_connected_components_of_a_long_chain(spark):
    edges = spark.range(700).selectExpr("id * 7 % 701 + 1 AS src", "(id * 7 + 7) % 701 + 1 AS dst")
    rows = connected_components(edges).collect()
    assert len(rows) == 701 and {r["component"] for r in rows} == {1}
