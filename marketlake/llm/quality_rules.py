"""Quality rules as a short-circuit cascade of column expressions.

:func:`measure` adds counts of words, symbols, repeated lines and repeated
five-word windows.  :func:`cascade` times each further rule on a sample, orders
the rules by how many rows they reject per second, and joins them into one
``CASE`` expression, so that a row that fails early never pays for later rules.
The order changes the running time only: a row is kept if no rule rejects it.
Everything is a built-in column expression and needs no shuffle.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
_SPACES = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


#: Name and condition under which a measured row is rejected.
RULES: Mapping[str, Callable[[Column], Column]] = {
    "symbols": lambda text: F.col("n_symbols") * 5 > F.col("n_words") * 2,
    "word_length": lambda text: ~F.col("word_chars").between(F.col("n_words") * 2, F.col("n_words") * 20),
    "repeated_lines": lambda text: F.col("n_dup_lines") * 10 > (F.length(text) - F.length(F.translate(text, "\n", "")) + 1) * 5,
    "capitals": lambda text: F.regexp_count(text, F.lit(r"\p{Lu}\p{Lu}+")) * 2 > F.col("n_words"),
    "few_letters": lambda text: F.regexp_count(text, F.lit(r"(?<!\S)[^\p{L}\s]+(?!\S)")) * 2 > F.col("n_words"),
    "unfinished_lines": lambda text: F.regexp_count(text, F.lit(r"(\.\.\.|…)[ \t]*(\n|$)")) * 2
    > F.length(text) - F.length(F.translate(text, "\n", "")) + 1,
}


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    A null text counts as empty: all counts are 0.  ``n_repeat_words`` counts
    the words inside five-word windows that occur at least twice in the text.
    Columns that already have one of the added names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.length(F.translate(x, _SPACES, "")) > 0)
    hidden = [f"_{x}" for x in ("words", "hashes", "windows", "sorted", "starts")]
    words, hashes, windows, ordered, starts = map(F.col, hidden)
    docs = docs.withColumns({
        "word_chars": F.length(F.translate(body, _SPACES, "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.translate(body, _SYMBOLS, ""))).cast("long"),
        "_lines": lines,
        "_words": F.array_remove(F.split(F.translate(body, _SPACES, " " * len(_SPACES)), " "), ""),
    })
    docs = docs.withColumns({
        "n_words": F.size(words).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform(words, lambda w: F.xxhash64(w)),
    })
    docs = docs.withColumn("_windows", F.when(F.size(hashes) >= WINDOW, F.transform(
        F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *(hashes[i + k] for k in range(1, WINDOW))))))
    docs = docs.withColumn("_sorted", F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    last = F.size(ordered) - 1
    docs = docs.withColumn("_starts", F.sort_array(F.transform(F.filter(
        ordered, lambda x, i: ((i > 0) & (ordered[F.greatest(i - 1, F.lit(0))]["h"] == x["h"]))
        | ((i < last) & (ordered[F.least(i + 1, last)]["h"] == x["h"]))), lambda x: x["i"])))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("at")),
        lambda s, i: F.struct((s["n"] + F.least(i - s["at"], F.lit(WINDOW))).alias("n"), i.alias("at")))["n"]
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_lines", *hidden)


def rule_order(docs: DataFrame, text: str = "text", rules: Mapping[str, Callable] = RULES,
               sample_rows: int = 2_000) -> list[str]:
    """Names of ``rules`` by rejected rows per second on about ``sample_rows`` rows, best first."""
    total = docs.count()
    if not total:
        return list(rules)
    sample = measure(docs.sample(min(1.0, sample_rows / total), seed=11), text).checkpoint()

    def run(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, rejected

    body = F.coalesce(F.col(text), F.lit(""))
    run(F.lit(False))
    idle = run(F.length(body) < 0)[0]
    worth = {}
    for name, rule in rules.items():
        seconds, rejected = min(run(rule(body)) for _ in range(2))
        worth[name] = rejected / max(seconds - idle, 0.001)
    return sorted(rules, key=lambda name: -worth[name])


def cascade(order: list[str], text: str = "text", rules: Mapping[str, Callable] = RULES) -> Column:
    """The first rule in ``order`` that rejects a measured row, null if none does."""
    body, verdict = F.coalesce(F.col(text), F.lit("")), None
    for name in order:
        verdict = (F if verdict is None else verdict).when(F.coalesce(rules[name](body), F.lit(False)), F.lit(name))
    return verdict if verdict is not None else F.lit(None).cast("string")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document.

    ``base_failed`` holds for texts of fewer than 10 words or with over a fifth
    of their words in repeated windows; such rows skip the cascade.
    """
    docs = docs.select("doc_id", "text")
    measured = measure(docs)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rejected_by = cascade(rule_order(docs))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), F.when(failed, False).otherwise(rejected_by.isNull()).alias("kept"))
