"""Language identification with error-correcting output codes.

Every language has a codeword of plus and minus signs.  Each place of it splits
the languages in two groups, and a binary classifier on hashed n-grams of bytes
tells which group a text is closer to.  The language whose codeword costs the
least is chosen, where a sign costs more the surer its classifier is of the
other one; so a few wrong classifiers are outvoted.  A text whose two nearest
codewords cost about the same is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text import CHUNK_BYTES, text_chunks

#: Places in the table that n-grams are hashed to, as a power of two.
BITS = 16
#: Fewest and most bytes of an n-gram.
SHORTEST, LONGEST = 2, 4
#: Signs in a codeword, at most.
CODE_LENGTH = 31
#: Documents with a language that the classifiers are fitted on, at most (about).
TRAINING_ROWS = 20_000
#: A text is ambiguous if its language is less probable than this.
SURE = 0.6
UNKNOWN = "und"

#: Every byte, with A-Z lower-cased and other ASCII characters but letters as spaces.
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32
_FOLDED[[*range(65), *range(91, 97), *range(123, 128)]] = 32


def codewords(languages: int, length: int = CODE_LENGTH) -> np.ndarray:
    """One row of -1 and 1 per language.

    Few languages have a sign for every way to split them in two.  For more, it
    is the random code, out of some hundred, whose closest rows differ most.
    """
    if languages < 2:
        return np.ones((languages, 0), np.int64)
    if 2 ** (languages - 1) - 1 <= length:
        return (np.arange(1, 2 ** (languages - 1)) >> np.arange(languages)[:, None] & 1) * 2 - 1
    random = np.random.default_rng(5)
    codes = [random.choice([-1, 1], (languages, length)) for _ in range(300)]
    return min(codes, key=lambda c: (np.triu(c @ c.T, 1).max() + length * (abs(c.sum(axis=0)) == languages).any()))


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and hashed place of every n-gram that stays in one row, in pieces."""
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for first in range(0, len(data), CHUNK_BYTES):
        part, own = (x[first:first + CHUNK_BYTES + LONGEST - 1] for x in (data, rows))
        part = _FOLDED[part]
        codes = part
        for n in range(2, LONGEST + 1):
            codes = codes[:max(0, len(part) - n + 1)] << np.uint32(8) | part[n - 1:]
            starts = slice(0, min(CHUNK_BYTES, len(codes)))
            if n >= SHORTEST:
                whole = own[:len(codes)][starts] == own[n - 1:][starts]
                places = (codes[starts][whole] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
                yield own[:len(codes)][starts][whole], places


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, place, n``: how often texts of a language hold n-grams of a place."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for row, end, data, offsets in text_chunks(batch.column("text")):
            langs = batch.column("lang").slice(row, end - row).dictionary_encode()
            numbers, names = np.asarray(langs.indices), langs.dictionary.to_pylist()
            for rows, places in _grams(data, offsets):
                found = np.bincount((numbers[rows].astype(np.int64) << BITS) + places, minlength=len(names) << BITS)
                for name, counts in zip(names, found.reshape(-1, 1 << BITS)):
                    totals[name] = totals.get(name, 0) + counts
    for name, counts in totals.items():
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(counts[at])],
                                         ["lang", "place", "n"])


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, and the n-gram weights of the classifier for each sign."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def fit(examples: DataFrame, max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """A model of ``examples`` (``id``, ``text``, ``lang``); rows without a text or language are skipped.

    When there are more than ``max_rows``, about as many with the smallest hashed
    ids are taken.  The driver receives counts, one for each language and place.
    """
    examples = examples.where("text IS NOT NULL AND lang IS NOT NULL")
    total = examples.count()
    if total > max_rows:
        share = int(max_rows / total * 1_000_000)
        examples = examples.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share)
    counts = (examples.select("text", F.col("lang").cast("string")).mapInArrow(_count, "lang string, place long, n long")
              .groupBy("lang", "place").agg(F.sum("n").alias("n")).toArrow())
    langs = counts["lang"].combine_chunks().dictionary_encode()
    order = np.argsort(names := np.array(langs.dictionary.to_pylist(), object))
    shares = np.full((len(names), 1 << BITS), 0.5)
    np.add.at(shares, (np.asarray(langs.indices), counts["place"].to_numpy()), counts["n"].to_numpy())
    shares = (shares / shares.sum(axis=1, keepdims=True))[order]
    codes = codewords(len(names))
    sides = [(codes == sign).astype(float) for sign in (1, -1)]
    means = [(s / np.maximum(1, s.sum(axis=0))).T @ shares for s in sides]
    return LanguageModel(names[order].tolist(), codes, np.log(means[0] / means[1]).astype(np.float32))


def margins(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each text and sign, how sure its classifier is of a plus: log odds, summed and divided by the root of their number."""
    n = len(offsets) - 1
    sums, counts = np.zeros((n, len(weights))), np.zeros(n)
    for rows, places in _grams(data, offsets):
        counts += np.bincount(rows, minlength=n)
        for k, w in enumerate(weights):
            sums[:, k] += np.bincount(rows, w[places], n)
    return sums / np.sqrt(np.maximum(1, counts))[:, None]


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``; columns of these names are replaced.

    Texts without a letter and null texts are ``und``, as is everything if no
    language was learnt; their score is 0 and they are ambiguous.
    """
    docs = docs.drop("lang_pred", "score", "ambiguous")
    names = pa.array(model.languages, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, scores = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for row, end, data, offsets in text_chunks(batch.column("text")):
                costs = np.logaddexp(0, -margins(data, offsets, model.weights)[:, None, :] * model.codes).sum(axis=2)
                best[row:end] = costs.argmin(axis=1)
                scores[row:end] = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, names.take(pa.array(best)), pa.array(scores)],
                                             [*batch.schema.names, "lang_pred", "score"])

    known = F.coalesce(F.rlike("text", F.lit(r"\p{L}")), F.lit(False))
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "ambiguous": F.lit(True)})
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(run, f"{fields}, lang_pred string, score double").withColumns({
        "lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(known, F.col("score")).otherwise(0.0),
        "ambiguous": ~known | (F.col("score") < SURE)})


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a row is kept from learning: crc32 of the id's text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(docs: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, ambiguous`` of every document, learnt from ``lang`` of those not held out."""
    model = fit(docs.where(~held_out()).select(F.col("doc_id").alias("id"), "text", "lang"), max_rows)
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
