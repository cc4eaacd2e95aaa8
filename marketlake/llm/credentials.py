"""Secret scan: certain patterns, and parts of credentials that only count together.

Assignments of passwords or tokens, access keys and long hexadecimal strings
are reported wherever they stand.  Weaker candidates (an account name, a random
looking string, the address of a service) are common in clean text.  They are
reported only if a complementary part lies near them in the same scope: an
identifier or endpoint beside a secret, or a secret beside either.  Scopes are
paragraphs.  The parts of a text are joined by a sweep over their sorted
intervals, so the work stays linear in their number.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Order of kinds among spans with the same start.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
#: Code points between two parts that still belong together, at most.
REACH = 200

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_IDENTIFIER = re.compile(r"""(?:user(?:name)?|login|client_?id|account(?:_?id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
                         re.ASCII | re.IGNORECASE)
_ENDPOINT = re.compile(r"[a-z][a-z0-9+]{1,12}://[A-Za-z0-9.-]+(?::[0-9]+)?")
_RANDOM = re.compile(r"[A-Za-z0-9+/_-]{32,}={0,2}")
#: A whole web address; what looks random in it is taken for its path.
_ADDRESS = re.compile(r"[a-z][a-z0-9+]{1,12}://[^\s\"'<>]+")
#: What separates the words of a path or title.
_SEPARATOR = re.compile(r"[/_-]")
_SCOPE_END = re.compile(r"\n[\x20\t\r]*\n")

#: Different characters that are enough for a random string of any length; shorter ones need a third of their length.
_VARIED = 20

_SPANS = "array<struct<kind: string, start: int, end: int>>"


def certain(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of assignments, access keys and hexadecimal strings."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def _looks_random(value: str) -> bool:
    """Whether the longest piece between separators is long and mixes digits and letters of both cases without many repeats."""
    value = max(_SEPARATOR.split(value), key=len)
    return (len(value) >= 16 and any(c.isdigit() for c in value) and any(c.islower() for c in value) and any(c.isupper() for c in value)
            and len(set(value)) >= min(len(value) / 3, _VARIED))


def linked(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Weak parts that lie near a complementary part (weak or certain) in the same scope."""
    weak = [(m.start(), 4, m.end()) for m in _RANDOM.finditer(text) if _looks_random(m[0])]
    if weak and "://" in text:
        addresses = [m.span() for m in _ADDRESS.finditer(text)]
        weak = [x for x in weak if (at := bisect(addresses, (x[0] + 1,))) == 0 or addresses[at - 1][1] <= x[0]]
    if ":" in text or "=" in text:
        weak += [(m.start(), 3, m.end()) for m in _IDENTIFIER.finditer(text)]
        weak += [(m.start(), 5, m.end()) for m in _ENDPOINT.finditer(text)]
    taken = {(start, end) for start, _, end in known}
    weak = [x for x in weak if (x[0], x[2]) not in taken]
    if not weak:
        return []
    secret = {0: True, 1: False, 2: True, 3: False, 4: True, 5: False}
    parts = sorted(known + weak)
    breaks = [m.start() for m in _SCOPE_END.finditer(text)]
    found = set()
    for backwards in (False, True):
        seen: dict[bool, tuple[int, int]] = {}  # the nearest part on this side: its near edge and scope
        scope = len(breaks) if backwards else 0
        for start, kind, end in reversed(parts) if backwards else parts:
            if backwards:
                while scope and breaks[scope - 1] >= start:
                    scope -= 1
            else:
                while scope < len(breaks) and breaks[scope] < start:
                    scope += 1
            other = seen.get(not secret[kind])
            gap = (other[0] - end if backwards else start - other[0]) if other else REACH + 1
            if kind > 2 and gap <= REACH and other[1] == scope:
                found.add((start, kind, end))
            edge = start if backwards else end
            held = seen.get(secret[kind])
            if not held or held[1] != scope or (edge < held[0] if backwards else edge > held[0]):
                seen[secret[kind]] = (edge, scope)
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.array(KINDS)
    for batch in batches:
        ends, rows = [0], []
        for value in batch.column(1):
            text = value.as_py() or ""
            known = certain(text)
            rows += sorted(known + linked(text, known))
            ends.append(len(rows))
        spans = pa.StructArray.from_arrays([
            kinds.take(pa.array([r[1] for r in rows], pa.int32())),
            pa.array([r[0] for r in rows], pa.int32()), pa.array([r[2] for r in rows], pa.int32())],
            ["kind", "start", "end"])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)], ["doc_id", "secrets"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, secrets``: kind, start and end (code points, end exclusive) by start, then kind.

    Every row of ``docs`` gives one row; null and empty texts have no secrets.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, secrets {_SPANS}")


def secret_digest(docs: DataFrame) -> DataFrame:
    """Per document: how many certain secrets of each kind, a digest of them, and all spans as text."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"].isin(*KINDS[:3]))
    return find_secrets(docs).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
