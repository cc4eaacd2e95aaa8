"""Exact set-similarity self-join with prefix filtering.

Comparing every pair of listings of a seller is quadratic in the seller's
listing count, and the busiest seller holds a large share of all listings.
Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006; Bayardo, Ma and
Srikant, 2007) avoids that without losing pairs: order all tokens by global
frequency, rarest first.  If two sets have Jaccard similarity at least t,
their first ``|A| - ceil(t*|A|) + 1`` tokens share at least one token.  So
candidate pairs come from joining (group, prefix token) entries, which are
rare tokens by construction, and each candidate is verified exactly.  With
t = a/b rational all bounds are computed in integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def word_sets(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, tokens``: distinct lower-cased words split on Unicode white space."""
    words = F.filter(F.split(F.lower(F.col(text_col)), r"(?U)\s+"), lambda w: w != "")
    return (df.select(id_col, F.array_distinct(words).alias("tokens"))
            .where(F.size("tokens") > 0))


def jaccard_pairs(sets: DataFrame, id_col: str, group_col: str, num: int = 4,
                  den: int = 5) -> DataFrame:
    """Pairs (a < b) in the same group with Jaccard(tokens) >= num/den, exactly.

    ``sets`` has ``id_col``, ``group_col`` and ``tokens`` (distinct strings).
    """
    exploded = sets.select(id_col, group_col, F.explode("tokens").alias("token"))
    freq = exploded.groupBy("token").agg(F.count(F.lit(1)).alias("freq"))
    ranked = (exploded.join(freq, "token")
              .groupBy(id_col, group_col)
              .agg(F.array_sort(F.collect_list(F.struct("freq", "token"))).alias("ordered")))
    size = F.size("ordered")
    # prefix length |A| - ceil(t*|A|) + 1 with t = num/den, in integers
    prefix_len = size - F.floor((size * num + den - 1) / den).cast("int") + 1
    prefixes = ranked.select(
        id_col, group_col, size.alias("n"),
        F.explode(F.slice(F.col("ordered.token"), 1, prefix_len)).alias("token"))
    left = prefixes.select(F.col(id_col).alias("a"), group_col, F.col("n").alias("na"), "token")
    right = prefixes.select(F.col(id_col).alias("b"), group_col, F.col("n").alias("nb"), "token")
    candidates = (left.join(right, [group_col, "token"])
                  .where((F.col("a") < F.col("b"))
                         # a size filter: |B| >= t|A| and |A| >= t|B|
                         & (F.col("nb") * den >= F.col("na") * num)
                         & (F.col("na") * den >= F.col("nb") * num))
                  .select("a", "b", group_col).distinct())
    ta = sets.select(F.col(id_col).alias("a"), F.col("tokens").alias("ta"))
    tb = sets.select(F.col(id_col).alias("b"), F.col("tokens").alias("tb"))
    inter = F.size(F.array_intersect("ta", "tb"))
    union = F.size(F.array_union("ta", "tb"))
    return (candidates.join(ta, "a").join(tb, "b")
            .where(inter * den >= union * num)
            .select("a", "b", group_col, (inter / union).cast("double").alias("similarity")))
