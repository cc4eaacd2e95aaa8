"""Benchmark decontamination with one FM-index per shard of training text.

Benchmark items are cut into phrases of ten words (a shorter item is one
phrase).  A shard, the rows of one Arrow batch, is indexed in three steps.
First, words that no phrase contains become separators, and stretches between
separators that are shorter than the shortest phrase are left out, since no
phrase can occur there.  Second, the suffix array and Burrows-Wheeler transform
of the rest are built, with a wavelet matrix for rank queries.  Third, all
phrases are searched backwards at once, and their occurrences are located by
walking to sampled suffix positions.  Overlapping occurrences merge into spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

WIDTH = 10
#: Characters of benchmark text that are searched for in one pass over the documents.
BLOCK_CHARS = 20_000_000
_SAMPLED = 16
#: The symbol between stretches; words have larger numbers.
_GAP = 1

#: Digits, letters and all bytes of non-ASCII characters stay; A-Z are lower-cased; the rest is space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class WaveletMatrix:
    """Rank queries over a sequence of symbols, one level for each bit."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self._levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.concatenate(([0], np.cumsum(ones)))
            self._levels.append((bit, before, len(symbols) - before[-1]))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before position ``end``."""
        start = np.zeros_like(end)
        for bit, before, zeros in self._levels:
            one = symbol >> bit & 1
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start


class FMIndex:
    """Backward search over an integer sequence whose last symbol is its only 0."""

    def __init__(self, symbols: np.ndarray, bits: int):
        n = len(symbols)
        order = np.argsort(symbols, kind="stable")
        rank = np.zeros(n, np.int64)
        step = 0
        key = symbols.astype(np.int64)
        while True:
            rank[order] = np.concatenate(([0], np.cumsum(key[order[1:]] != key[order[:-1]])))
            if rank[order[-1]] == n - 1:
                break
            step = step * 2 or 1
            later = np.zeros(n, np.int64)
            later[:n - step] = rank[step:] + 1
            key = rank * (n + 1) + later
            order = np.argsort(key, kind="stable")
        self._last = symbols[order - 1]
        self._wavelet = WaveletMatrix(self._last, bits)
        self._first = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=1 << bits))))
        self._kept = order % _SAMPLED == 0
        self._sample = np.where(self._kept, order, -1)[self._kept]
        self._sample_rank = np.cumsum(self._kept) - 1

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase number, position)`` of all occurrences; phrases are rows padded on the left with -1."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self._last), np.int64)
        for symbol in phrases.T[::-1]:
            at = np.flatnonzero((symbol >= 0) & (low < high))
            wanted = symbol[at]
            low[at] = self._first[wanted] + self._wavelet.rank(wanted, low[at])
            high[at] = self._first[wanted] + self._wavelet.rank(wanted, high[at])
        counts = high - low
        phrase = np.repeat(np.arange(len(phrases)), counts)
        row = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        position, walked = np.zeros(len(row), np.int64), 0
        open_ = np.arange(len(row))
        while len(open_):
            known = self._kept[row[open_]]
            done = open_[known]
            position[done] = self._sample[self._sample_rank[row[done]]] + walked
            open_ = open_[~known]
            symbol = self._last[row[open_]]
            row[open_] = self._first[symbol] + self._wavelet.rank(symbol, row[open_])
            walked += 1
        return phrase, position


class PhraseBook:
    """The distinct phrases of some benchmark items, as rows of word numbers."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], width: int = WIDTH):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 2) for w in words_of((text or "").encode())]
            for i in range(max(1, len(words) - width + 1) if words else 0):
                owners.setdefault(tuple(words[i:i + width]), set()).update([] if item is None else [item])
        self.owners = list(owners.values())
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.phrases = np.full((len(owners), width), -1, np.int64)
        for row, phrase in enumerate(owners):
            self.phrases[row, width - len(phrase):] = phrase
        self.bits = (len(self.numbers) + 1).bit_length()

    def occurrences(self, texts: Iterable[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(number of words, phrase numbers, word positions)`` for each text of a shard."""
        sizes, shard, places, at = [], [], [], 0
        shortest = int(self.lengths.min(initial=1 << 40))
        for row, text in enumerate(texts):
            words = words_of(text)
            sizes.append(len(words))
            known = np.fromiter(map(self.numbers.get, words, repeat(_GAP)), np.int64, len(words))
            edge = np.flatnonzero(np.diff(np.concatenate(([False], known > _GAP, [False]))))
            for start, end in edge.reshape(-1, 2)[edge[1::2] - edge[::2] >= shortest].tolist():
                shard += [known[start:end], np.full(1, _GAP)]
                places.append((at, row, start))
                at += end - start + 1
        found, rows = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
        if shard:
            phrase, position = FMIndex(np.concatenate([*shard, np.zeros(1, np.int64)]), self.bits).search(self.phrases)
            spots = np.array(places)
            run = np.searchsorted(spots[:, 0], position, "right") - 1
            order = np.argsort(spots[run, 1], kind="stable")
            rows = spots[run, 1][order]
            found = np.stack((phrase, spots[run, 2] + position - spots[run, 0]), 1)[order]
        cuts = np.searchsorted(rows, np.arange(len(sizes) + 1))
        for row, size in enumerate(sizes):
            yield size, *found[cuts[row]:cuts[row + 1]].T


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts.tolist(), ends.tolist())):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


_ADDED = [
    StructField("n_words", LongType()), StructField("items", ArrayType(StringType())),
    StructField("spans", ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])))]


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with ``n_words``, the ``items`` found in each text and the merged ``spans`` of hit words.

    Spans are word positions, end exclusive.  A null text has no words.  The
    benchmark is taken in blocks of about ``block_chars`` characters; each block
    is one more step of the same pass over the documents.  Passages of benchmark
    rows without an id count, but add nothing to ``items``.  Columns that already
    have one of the added names are replaced.
    """
    names = [f.name for f in _ADDED]
    docs = docs.drop(*names)
    schema = StructType([*docs.schema.fields, *_ADDED])
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    blocks = 1 + (benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        shared = docs.sparkSession.sparkContext.broadcast(PhraseBook(map(tuple, part.collect()), width))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            book = shared.value
            for batch in batches:
                sizes, items, spans = [], [], []
                texts = (t.as_py() or b"" for t in batch.column("text").cast(pa.binary()))
                earlier = (zip(batch.column("items").to_pylist(), batch.column("spans").to_pylist())
                           if "spans" in batch.schema.names else repeat(([], [])))
                for (size, phrase, start), (old_items, old_spans) in zip(book.occurrences(texts), earlier):
                    sizes.append(size)
                    items.append(sorted(set(old_items).union(*(book.owners[p] for p in set(phrase.tolist())))))
                    known = np.array([(s["start"], s["end"]) for s in old_spans], np.int64).reshape(-1, 2)
                    spans.append([{"start": s, "end": e} for s, e in _merged(
                        np.concatenate((start, known[:, 0])), np.concatenate((start + book.lengths[phrase], known[:, 1])))])
                kept = [c for c in batch.schema.names if c not in names]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in kept), pa.array(sizes, pa.int64()), pa.array(items, pa.list_(pa.string())),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], [*kept, *names])

        docs = docs.mapInArrow(search, schema)
    return docs


def cut_passages(found: DataFrame) -> DataFrame:
    """The documents of :func:`find_passages` without the text of their spans.

    A text keeps everything before the first and after the last word of a span;
    null texts stay null.
    """
    import re

    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    kept = [f for f in found.schema.fields if f.name not in [a.name for a in _ADDED]]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                text = text.as_py()
                if text and (spans := spans.as_py()):
                    at = [m.span() for m in word.finditer(text.translate(lower))]
                    for s in reversed(spans):
                        text = text[:at[s["start"]][0]] + text[at[s["end"] - 1][1]:]
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if f.name == "text" else batch.column(f.name) for f in kept],
                [f.name for f in kept])

    return found.mapInArrow(cut, StructType(kept))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items they come from."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return find_passages(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).cast(BooleanType()).alias("contaminated"))
