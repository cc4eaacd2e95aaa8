"""Corpus jobs against brute force on small tables that the tests make up.

All texts are invented, credentials and chat turns among them.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm import (chat, credentials, decontamination, line_dedup, near_duplicates, packing, quality_model,
                            quality_rules, substring_dedup, text, token_counts)

DOCS = "doc_id long, text string, lang string, score double"
SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def smallest_reachable(nodes, linked):
    """The smallest node that each node reaches through ``linked`` pairs."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with copies, edits, shared passages, nulls, empty, odd and very long ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéßñ", k=rng.randint(2, 7))) for _ in range(400)]

    def prose(n):
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", ". ", "\n"]) for _ in range(n))

    texts = [prose(rng.randint(1, 150)) for _ in range(60)]
    for text in texts[:12]:
        for _ in range(3):
            parts = text.split(" ")
            parts[rng.randrange(len(parts))] = "edited"
            texts.append(" ".join(parts))
    shared = prose(70)
    texts += [prose(40) + shared + prose(30) for _ in range(5)]
    texts += [texts[3], texts[3].upper(), None, None, "", " \n\t", "One", "one", "x" * 700, "ab" * 300, "a b a b a b a b " * 40,
              "　日本語 テキスト\x1c", prose(20_000)]
    return [(k * 3, t, "xx", 0.5) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for k, text, *_ in rows:
        w = SPACE_WORD.findall((text or "").translate(LOWER))
        sets[k] = {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, linked)
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs, 3, 85).collect()}
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in got.items()} == {
        k: (len(sets[k]), want[k], want[k] == k) for k in sets}
    assert len(set(want.values())) < len(want)


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    text = " ".join(f"w{k}" for k in range(40))
    no_id = " ".join(f"v{k}" for k in range(40))
    table = spark.createDataFrame(
        [(1, text), (1, text), (None, text), (2, "other words"), (2, "the same id"), (None, None),
         (None, no_id), (None, no_id), (None, no_id + " more")], "doc_id long, text string")
    kept = Counter((r.doc_id, (r.text or "")[:11]) for r in near_duplicates.without_near_duplicates(table).collect())
    assert kept == Counter([(1, text[:11]), (2, "other words"), (2, "the same id"), (None, ""), (None, no_id[:11])])


def test_pruning_bounds_grow_with_the_accepted_miss():
    strict, loose = near_duplicates.pruning_bounds(85, 1e-9), near_duplicates.pruning_bounds(85, 1e-2)
    assert all(a[1] < b[1] < b[0] for a, b in zip(strict, loose))


def test_repeated_lines_match_all_pairs(docs, rows):
    where = defaultdict(list)
    for k, text, *_ in rows:
        for i, line in enumerate((text or "").split("\n")):
            if SPACE_WORD.search(line):
                where[line.translate(LOWER)].append((k, i))
    grams = {min(at): {line[j:j + 6] for j in range(max(1, len(line) - 5))} for line, at in where.items()}
    postings = defaultdict(set)
    for at, found in grams.items():
        for g in found:
            postings[g].add(at)
    linked = [(a, b) for a in grams for b in set().union(*(postings[g] for g in grams[a])) if a < b
              and 100 * len(grams[a] & grams[b]) >= 70 * len(grams[a] | grams[b])]
    rests = defaultdict(list)
    for line, at in where.items():
        for i in range(len(line) if 20 <= len(line) <= 40 else 0):
            rests[i, line[:i], line[i + 1:]].append(min(at))
    linked += [(at[0], x) for at in rests.values() for x in at[1:]]
    root = smallest_reachable([min(at) for at in where.values()], linked)
    removed = defaultdict(set)
    for at in where.values():
        for k, i in at:
            if (k, i) != root[min(at)]:
                removed[k].add(i)
    got = {r.doc_id: set(r.removed) for r in line_dedup.line_summary(docs).collect()}
    assert got == {k: removed[k] for k, *_ in rows}
    rest = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    for k, text, *_ in rows:
        lines = (text or "").split("\n")
        left = [x for i, x in enumerate(lines) if i not in removed[k]]
        if any(SPACE_WORD.search(x) for x in left) or not removed[k]:
            assert (rest[k] or "") == "\n".join(left)
        else:
            assert k not in rest


def test_lines_with_one_changed_character_are_repeats(spark):
    rng = random.Random(8)
    lines = ["".join(rng.choices("abcdefghijklmnoprstuvwé 0123456789", k=n - 2)) + "xy" for n in range(20, 81) for _ in range(3)]
    changed = []  # made-up typing errors
    for line in lines:
        at = rng.randrange(len(line))
        changed.append(line[:at] + ("7" if line[at] != "7" else "4") + line[at + 1:])
    table = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(changed))], "doc_id long, text string")
    assert {r.doc_id: r.removed for r in line_dedup.line_summary(table).collect()} == {1: [], 2: list(range(len(lines)))}


def test_lines_with_changed_words_are_repeats(spark):
    """Made-up lines of 77 to 400 characters with one changed word, those from 155 on with two."""
    rng = random.Random(9)

    def words(n):
        return ["".join(rng.choices("abcdefghijklmnoprstuvw", k=5)) for _ in range(n)]

    lines = [words(n) for n in range(13, 67)]
    changed = [list(line) for line in lines]
    for line in changed:
        for k in rng.sample(range(1, len(line) - 1), 2 if len(line) > 25 else 1):
            line[k] = words(1)[0]
    table = spark.createDataFrame([(k, "\n".join(map(" ".join, x))) for k, x in enumerate((lines, changed))], "doc_id long, text string")
    assert {r.doc_id: r.removed for r in line_dedup.line_summary(table).collect()} == {0: [], 1: list(range(len(lines)))}


def test_texts_are_hashed_once_for_all_that_lines_need(spark, monkeypatch):
    class Docs:
        def select(self, *columns):
            return self

        def mapInArrow(self, step, schema):
            return step

    hashed = []
    start = text.RangeHash.__init__
    monkeypatch.setattr(text.RangeHash, "__init__", lambda self, data: hashed.append(len(data)) or start(self, data))
    lines = "a line of some words\n\nand another one, longer\nA line of some words"
    batch = pa.RecordBatch.from_arrays([pa.array([4, 5]), pa.array([lines, None]), pa.array([8, 9])], ["doc_id", "text", "row"])
    found, = line_dedup._lines(Docs())(iter([batch]))
    assert hashed == [len(lines)]
    assert found.column("line").to_pylist() == [0, 2, 3] and found.column("n_lines").to_pylist() == [3, None, None]


def test_lines_of_documents_with_shared_or_missing_ids(spark):
    texts = [(1, "a line of the first\nanother of it"), (None, "a line of the first\nonly here, zero"), (None, "unique words, one\nanother of it"),
             (7, "seventh has this\nthe end"), (7, "a line of the first\nclosing remark"), (None, None)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    assert Counter(map(tuple, line_dedup.without_repeated_lines(table).collect())) == Counter([
        texts[0], (None, "only here, zero"), (None, "unique words, one"), texts[3], (7, "closing remark"), (None, None)])


def test_cut_repeats_match_counts_of_all_strings(docs, rows):
    data = {k: (t or "").encode() for k, t, *_ in rows}
    seen = Counter(t[i:i + 200] for t in data.values() for i in range(len(t) - 199))
    got = {r.doc_id: r for r in substring_dedup.cut_repeats(docs).collect()}
    for k, text in data.items():
        inside = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                inside[i:i + 200] = b"\1" * 200
        assert bytes(got[k].rest) == bytes(c for c, cut in zip(text, inside) if not cut)
        assert [(s.start, s.end) for s in got[k].spans] == [m.span() for m in re.finditer(b"\1+", bytes(inside))]


def test_merge_of_front_coded_runs_sorts():
    rng = np.random.default_rng(3)
    runs, everything = [], []
    for n in (7, 1, 30, 12, 5):
        keys = np.sort(rng.integers(0, 2, (n, 40), np.uint8).view("S40").ravel()).view(np.uint8).reshape(-1, 40)
        keys = keys[np.lexsort(keys.T[::-1])]
        shared = substring_dedup.shared_prefixes(keys)
        runs.append((shared.tobytes(), keys[np.arange(40) >= shared[:, None]].tobytes()))
        everything += [(bytes(k), r) for r, k in enumerate(keys) for r in [len(runs) - 1]]
    order, shared = substring_dedup.merge(runs)
    want = sorted(k for k, _ in everything)
    at = [iter([k for k, r in everything if r == run]) for run in range(len(runs))]
    assert [next(at[r]) for r in order] == want
    assert shared[1:].tolist() == [len(os.path.commonprefix([a, b])) for a, b in zip(want, want[1:])]


def test_contamination_matches_search_of_every_phrase(spark, docs, rows):
    items = [(1, rows[0][1]), (2, " ".join(rows[70][1].split()[5:30])), (3, "ab abab"), (10, "One"), (11, None), (12, "- !"), (None, "x"),
             (None, " ".join(rows[71][1].split()[:15]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    phrases = defaultdict(set)
    for item, text in items:
        w = word.findall((text or "").translate(LOWER))
        for i in range(max(1, len(w) - 9) if w else 0):
            phrases[tuple(w[i:i + 10])].update([] if item is None else [str(item)])
    want = {}
    for k, text, *_ in rows:
        w, hit, found = word.findall((text or "").translate(LOWER)), set(), set()
        for n in {len(p) for p in phrases}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in phrases:
                    hit.update(range(i, i + n))
                    found |= phrases[tuple(w[i:i + n])]
        want[k] = (len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    assert {r[0]: tuple(r)[1:] for r in decontamination.contamination(docs, benchmark).collect()} == want
    blocks = decontamination.find_passages(docs, benchmark, block_chars=100)
    assert {r.doc_id: sum(s.end - s.start for s in r.spans) for r in blocks.collect()} == {k: w[1] for k, w in want.items()}
    clean = decontamination.cut_passages(decontamination.find_passages(docs, benchmark))
    assert clean.columns == docs.columns and clean.count() == len(rows)


def test_packing_is_gapless_complete_and_tight(docs, rows):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    want = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t, *_ in rows}
    pieces = packing.token_pieces(docs, tokenizer_file, 300).checkpoint()
    got = defaultdict(list)
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(got[r.doc_id]) and r.length <= 300
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert got == want
    packed = packing.pack(pieces, 300).orderBy("sequence_id", "offset").collect()
    ends = Counter()
    for r in packed:
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert len(packed) == pieces.count() and max(ends.values()) <= 300
    bins: list[int] = []  # the longest first, each in the first sequence with room for it
    for r in sorted(packed, key=lambda r: -r.length):
        spot = next((i for i, used in enumerate(bins) if used + r.length <= 300), None)
        bins = [*bins, r.length] if spot is None else [*bins[:spot], bins[spot] + r.length, *bins[spot + 1:]]
    assert len(ends) <= len(bins)


def test_packed_documents_hold_their_tokens(spark):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    texts = {k: " ".join(["one more word"] * k) for k in range(9)}
    tokenizer = Tokenizer.from_file(tokenizer_file)
    want = {k: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for k, t in texts.items()}
    packed = packing.packed_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), tokenizer_file, 10)
    got = defaultdict(list)
    for r in packed.orderBy("doc_id", "piece").collect():
        assert len(r.ids) == 4 * r.length
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert got == want


def test_fullest_combination_matches_all_subsets():
    rng = random.Random(2)
    for _ in range(60):
        available = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(5)}
        room, sums = rng.randint(1, 90), {0}
        for length, count in available.items():
            sums = {s + length * c for s in sums for c in range(count + 1)}
        taken = packing.fullest(available, room)
        assert all(c <= available[x] for x, c in taken.items())
        assert sum(x * c for x, c in taken.items()) == max(s for s in sums if s <= room)


def test_quality_measures_match_counts_in_python(docs, rows):
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(docs).collect()}
    for k, text, *_ in rows:
        w = SPACE_WORD.findall(text or "")
        windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        seen, covered = Counter(windows), set()
        for i, x in enumerate(windows):
            if seen[x] > 1:
                covered.update(range(i, i + 5))
        lines = [x for x in (text or "").split("\n") if SPACE_WORD.search(x)]
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert not (r.kept and r.base_failed)


def test_rule_order_does_not_change_verdicts(docs):
    measured, names = quality_rules.measure(docs), list(quality_rules.RULES)
    kept = [{r.doc_id for r in measured.where(quality_rules.cascade(order).isNull()).collect()} for order in (names, names[::-1])]
    assert kept[0] == kept[1]


def test_parts_of_credentials_count_only_together():
    def kinds(text):
        known = credentials.certain(text)
        return [credentials.KINDS[k] for _, k, _ in sorted(known + credentials.linked(text, known))]

    random_text = "q7XbR2mKp9LtV4nZc8WsY1dFg6HjA3eU"  # made up for the test
    assert kinds(f"see {random_text} there") == []
    assert kinds(f"username: ana key {random_text}") == ["identifier", "secret"]
    assert kinds(f"username: ana\n\nkey {random_text}") == []
    assert kinds("username: ana" + " x" * 200 + random_text) == []
    assert kinds("host db://files.example:99 with password = hunter22") == ["endpoint", "assign"]
    long_text = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=400))  # made up too
    assert kinds(f"username: ana key {long_text}") == ["identifier", "secret"]
    assert kinds("token=token:abcdefgh") == []
    for path in ("News/2020/03/Some-Long-Article-Title-About-Gardens", f"files/{random_text}"):
        assert kinds(f"read https://example.org/{path} today") == []
    assert kinds(f"https://example.org/login then {random_text}") == ["endpoint", "secret"]
    assert kinds("TOKEN: 'abc.def' AKIA" + "A1" * 8 + " " + "0f" * 12) == ["assign", "access", "hex"]


def test_secret_digest_equals_a_direct_search(spark):
    """Made-up texts of pieces that base patterns match or just miss."""
    rng = random.Random(3)
    pieces = ["password", "Token", "api_key", "APIKEY", "secret", ":", "=", " ", "'", '"', "\n", "é", "hunter2", "abc.def/+=", "AKIA", "A1B2C3D4E5F6G7H8",
              "0123456789abcdef", "deadbeef", "x", "https://a.example/"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(400)] + [None, ""]
    patterns = [("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
                ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    total = 0
    for r in credentials.secret_digest(table).collect():
        found = [[(m.start(), k, m.end()) for m in re.finditer(p, texts[r.doc_id] or "", re.ASCII) if len(m[group]) >= least]
                 for k, (_, p, group, least) in enumerate(patterns)]
        spans = [f"{patterns[k][0]}:{a}:{b}" for a, k, b in sorted(sum(found, []))]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(map(len, found)) and r.base_sha256 == sha(",".join(spans))
        assert set(spans) <= set(r.spans.split(",")) | {""}
        total += len(spans)
    assert total > 200


def test_steps_keep_columns_of_any_name(spark):
    names = ["removed", "_row", "_empty", "items", "spans", "n_words", "row"]
    texts = ["one line that is here\nand another", "one line that is here\nthe rest of it", None, "a b c d e f", "a b c d e f"]
    table = spark.createDataFrame([(k, t, *range(k, k + 7)) for k, t in enumerate(texts)], ", ".join(["doc_id long", "text string", *(f"{n} int" for n in names)]))
    for step, left in ((line_dedup.without_repeated_lines, {0, 1, 2, 3}), (near_duplicates.without_near_duplicates, {0, 1, 2, 3})):
        found = step(table)
        assert found.columns == table.columns
        assert {r[0]: tuple(r)[2:] for r in found.collect()} == {k: tuple(range(k, k + 7)) for k in left}


def test_token_counts_match_a_table_per_word(docs, rows):
    scores = {"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -2.5, "▁ab": -3.0, "ba": -2.2, "c": -4.0, "de": -1.0, "é": -5.0}
    trie = token_counts.PieceTrie(scores)

    def alone(word):
        best = [(0.0, 0)]
        for i in range(1, len(word) + 1):
            options = [(best[j][0] - scores[word[j:i]], best[j][1] + 1) for j in range(i) if word[j:i] in scores]
            if word[i - 1] not in scores:
                n = len(word[i - 1].encode())
                options.append((best[i - 1][0] - n * trie.byte_score, best[i - 1][1] + n))
            best.append(min(options))
        return best[-1][1]

    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, scores, max_nodes=50).collect()}
    assert got == {k: sum(alone("▁" + w) for w in (t or "").split()) for k, t, *_ in rows}


def test_chat_windows_read_back(spark):
    turns = [(1, 0, "system", "be <kind> \\b\\l"), (1, 1, "user", "x" * 5000), (1, 2, "assistant", "\n>\n</turn>\n"),
             (1, 3, "assistant", "y" * 3000), (1, 3, "assistant", "y" * 3000), (1, 4, None, None), (2, None, "a>\nb", ""),
             (2, 0, "assistant", "### <turn user>"), (None, 0, "user", "hello")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digest(table).collect()}
    by = defaultdict(list)
    for c, turn, role, text in turns:
        by[c].append((-1 if turn is None else turn, role or "", text or ""))
    for c, found in by.items():
        found.sort()
        learnt = "".join(t for _, r, t in found if r == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(found), sha("".join(f"{r}\n{t}\n" for _, r, t in found)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learnt), sha(learnt))
    windows = chat.chat_windows(table).where("conv_id = 1").collect()
    assert len(windows) > 1 and any(w.text.startswith("<turn system>") for w in windows if w.window > 0)


def test_chat_windows_keep_their_budget(spark):
    """Made-up conversations with short and long system turns; a window over budget has a single new turn and nothing else."""
    rng = random.Random(6)
    turns = [(c, k, "system" if k == 0 and c % 4 else ("user", "assistant")[k % 2], "wé" * rng.choice([3, 40, 300, 900, 2000 if k or c % 4 > 1 else 9]))
             for c in range(12) for k in range(25)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    system = {c: len(t.encode()) // 4 + 4 for c, k, role, t in turns if role == "system"}
    repeated = 0
    for w in chat.chat_windows(table).collect():
        texts = re.findall(r"<turn (\w+)>\n(.*?)</turn>\n", w.text)
        tokens = sum(len(t.encode()) // 4 + 4 for _, t in texts)
        assert tokens <= 1024 or len(texts) == 1
        repeated += w.n_repeated
        if system.get(w.conv_id, 1024) <= 512 and texts[0][0] != "system":
            assert len(texts) == 1 and tokens + system[w.conv_id] > 1024
    assert repeated > 50


def test_quality_model_on_held_out_rows(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefg", k=5)) for _ in range(300)]
    rows = [(k, " ".join(rng.choice(words) + ("!!" if k % 3 == 0 and rng.random() < 0.3 else "") for _ in range(40)), int(k % 3 > 0))
            for k in range(900)]
    table = spark.createDataFrame([*rows, (1000, None, None), (1001, "", 1)], "doc_id long, text string, quality int")
    scored = quality_model.quality_scores(table, table.select("doc_id", "quality")).join(table, "doc_id").collect()
    held = [r for r in scored if r.held_out and r.doc_id < 900]
    assert len(scored) == 902 and len(held) > 100
    assert sum(r.predicted == r.quality for r in held) > 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in scored)


def test_empty_tables_give_empty_results(spark, empty):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for found in (near_duplicates.near_duplicate_groups(empty), line_dedup.line_summary(empty), substring_dedup.repeat_digest(empty),
                  decontamination.contamination(empty, benchmark), packing.packed_documents(empty, tokenizer_file),
                  quality_rules.quality_verdicts(empty), credentials.secret_digest(empty), chat.conversation_digest(turns),
                  token_counts.token_counts(empty, {"a": -1.0}), quality_model.quality_scores(empty, labels)):
        assert found.count() == 0
