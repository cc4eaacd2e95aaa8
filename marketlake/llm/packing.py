"""Packing of tokenised documents into sequences of a fixed capacity.

Documents are cut into pieces of at most ``capacity`` tokens.  How many
sequences are needed depends on the piece lengths alone, and there are at most
``capacity`` of those, so the plan is made from their histogram, whatever the
number of documents: each sequence starts with the longest length left, and a
bitset of reachable sums over the lengths still available finds the fullest
combination for the rest (minimum slack).  That combination is taken as often as
the counts allow.  Pieces of one length are interchangeable; they are numbered
in salted groups and each finds its place by its number.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlake.operators.keys import materialize

CAPACITY = 4096
END_OF_TEXT = 1
#: A task forgets the words it has encoded beyond so many, which bounds its memory.
CACHED_WORDS = 400_000
#: Pieces of one length that are numbered in one group, about.
GROUP_ROWS = 500_000

_PLAIN_WORD = re.compile("([A-Za-zß-öø-ÿÀ-ÖØ-Þ]+)([!#$%&*+,./:;=?@|-]*)")


class WordEncoder:
    """Token ids of texts, found once per distinct word between white space.

    Ids are little-endian unsigned 32-bit integers in a row.  The vocabulary
    must drop white space and encode the words between it independently.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._ids: dict[bytes, bytes] = {}
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self._shown = dict(zip(visible, map(chr, visible)))
        self._shown |= {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in self._shown)}

    def _model_ids(self, part: str) -> list[int]:
        shown = part if part.isascii() else "".join(map(self._shown.__getitem__, part.encode()))
        return [t.id for t in self._tokenizer.model.tokenize(shown)]

    def _learn(self, words: set[bytes]) -> None:
        rest = []
        for word in words:
            plain = _PLAIN_WORD.fullmatch(text := word.decode("utf-8", "replace"))
            if plain:  # letters, then marks: normalising is lower-casing, and the cut is known
                ids = self._model_ids(plain[1].lower())
                if plain[2]:
                    ids += self._model_ids(plain[2])
                self._ids[word] = np.array(ids, "<u4").tobytes()
            else:
                rest.append((word, text))
        encoded = self._tokenizer.encode_batch_fast([text for _, text in rest], add_special_tokens=False)
        for (word, _), found in zip(rest, encoded):
            self._ids[word] = np.array(found.ids, "<u4").tobytes()

    def __call__(self, text: bytes) -> bytes:
        words = text.split()
        if new := set(words).difference(self._ids):
            if len(self._ids) > CACHED_WORDS:
                self._ids.clear()
                new = set(words)
            self._learn(new)
        return b"".join(map(self._ids.__getitem__, words))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                 end_of_text: int = END_OF_TEXT) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's ids and ``end_of_text``, cut where too long.

    ``ids`` holds little-endian unsigned 32-bit integers.  Null and empty texts
    give one piece with ``end_of_text`` alone.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = WordEncoder(tokenizer_file)
        end = np.array([end_of_text], "<u4").tobytes()
        for whole in batches:
            for first in range(0, whole.num_rows, 1_000):
                batch = whole.slice(first, 1_000)
                rows, places, parts = [], [], []
                for row, text in enumerate(batch.column(1).cast(pa.binary())):
                    ids = encode(text.as_py() or b"") + end
                    for at in range(0, len(ids), 4 * capacity):
                        rows.append(row)
                        places.append(at // 4)
                        parts.append(ids[at:at + 4 * capacity])
                start = np.array(places, np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows, pa.int64())), pa.array((start // capacity).astype(np.int32)),
                    pa.array(start), pa.array([len(x) // 4 for x in parts], pa.int64()),
                    pa.array(parts, pa.binary())], names)

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def fullest(available: Mapping[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum is the largest up to ``room``."""
    sums, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length, count in available.items():
        count, share = min(count, room // length), 1
        while count > 0 and not sums >> room & 1:
            share = min(share, count)
            steps.append((length, share, sums))
            sums |= sums << length * share & mask
            count -= share
            share *= 2
        if sums >> room & 1:
            break
    total, taken = sums.bit_length() - 1, {}
    for length, share, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + share
            total -= length * share
    return taken


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths and how many sequences each fills; together they use up ``histogram``."""
    left = {length: histogram[length] for length in sorted(histogram, reverse=True) if histogram[length] > 0}
    plan = []
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        taken = fullest(left, capacity - longest)
        left[longest] += 1
        taken[longest] = taken.get(longest, 0) + 1
        times = min(left[length] // count for length, count in taken.items())
        plan.append((taken, times))
        for length, count in taken.items():
            left[length] -= count * times
            if not left[length]:
                del left[length]
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length", told_by: Sequence[str] = ()) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in as few sequences as can be found.

    Lengths lie between 1 and ``capacity``.  ``pieces`` is read more than once,
    so it should be a written table.  Other columns are kept.  ``told_by`` names
    those that tell pieces apart, if not all do; pieces equal in them are interchangeable.
    """
    salts = max(8, math.ceil(pieces.count() / GROUP_ROWS))
    pieces = pieces.drop("sequence_id", "offset")
    told_by = told_by or pieces.columns
    pieces = pieces.withColumn("_salt", F.pmod(F.xxhash64(*told_by), F.lit(salts)))
    groups = pieces.groupBy(F.col(length).alias("_length"), F.col("_salt").alias("_group")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("_length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0))).checkpoint()
    histogram = {r[0]: r[1] for r in groups.groupBy("_length").agg(F.sum("n")).collect()}

    keys, places, used, sequences = [], [], dict.fromkeys(histogram, 0), 0
    for taken, times in plan_sequences(histogram, capacity):
        at = 0
        for size, count in taken.items():
            keys.append((size << 44) + used[size])
            places.append((sequences, count, at))
            used[size] += count * times
            at += size * count
        sequences += times
    order = np.argsort(np.array(keys, np.int64))
    shared = pieces.sparkSession.sparkContext.broadcast(
        (np.array(keys, np.int64)[order], np.array(places, np.int64).reshape(-1, 3)[order]))

    numbered = (pieces.withColumn("_number", F.row_number().over(
        Window.partitionBy(length, "_salt").orderBy(*told_by)))
        .join(groups, (F.col(length) == F.col("_length")) & (F.col("_salt") == F.col("_group")))
        .withColumn("_number", F.col("_number") - 1 + F.col("_before"))
        .drop("_salt", "_length", "_group", "n", "_before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, spots = shared.value
        for batch in batches:
            sizes = np.asarray(batch.column(length), np.int64)
            wanted = (sizes << 44) + np.asarray(batch.column("_number"), np.int64)
            at = np.searchsorted(starts, wanted, "right") - 1
            number = wanted - starts[at] if len(starts) else wanted
            first, count, offset = spots[at].T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(first + number // count),
                 pa.array(offset + number % count * sizes)], [*kept, "sequence_id", "offset"])

    kept = [c for c in numbered.columns if c != "_number"]
    return numbered.mapInArrow(place, StructType([
        *(f for f in numbered.schema.fields if f.name != "_number"),
        StructField("sequence_id", LongType()), StructField("offset", LongType())]))


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of every piece of every document, their checksum, and where they lie.

    A sequence is the ``ids`` (as in :func:`token_pieces`) of its pieces by ``offset``.
    """
    told_by = ["doc_id", "piece", "start", "length", "ids_crc32"]
    pieces = materialize(token_pieces(docs, tokenizer_file, capacity).withColumn("ids_crc32", F.crc32("ids")).select(
        *told_by, "ids", F.monotonically_increasing_id().alias("_piece")), "pieces")
    places = pack(pieces.drop("ids"), capacity, told_by=told_by)  # the ids are heavy, and follow when all places are known
    return places.join(pieces.select("_piece", "ids"), "_piece").drop("_piece")
