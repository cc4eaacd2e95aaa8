"""Language identification: codewords, held-out accuracy and odd texts."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from marketlake.llm.language_id import codewords, document_languages, fit, identify, margins
from tests.conftest import data_dir


@pytest.mark.parametrize("languages, apart", [(2, 1), (4, 4), (5, 8), (12, 8), (60, 5)])
def test_codewords_differ_in_many_places(languages, apart):
    codes = codewords(languages)
    assert set(np.unique(codes)) == {-1, 1}
    assert all((a != b).sum() >= apart for k, a in enumerate(codes) for b in codes[:k])
    assert (abs(codes.sum(axis=0)) < languages).all()  # every place splits the languages


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    lang = {r["doc_id"]: r["lang"] for r in docs.select("doc_id", "lang").collect()}
    found = document_languages(docs).collect()
    assert len(found) == len(lang)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in found)
    tested = [r for r in found if r["held_out"]]
    right = sum(r["lang_pred"] == lang[r["doc_id"]] for r in tested)
    assert len(tested) > 200 and right >= 0.97 * len(tested)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_held_out_rows_and_other_columns_teach_nothing(spark):
    rows = [(k, text, lang, "web") for k in range(60) for text, lang in [("the cat and the hat", "en"), ("der hund und das haus", "de")][k % 2:][:1]]
    changed = [(k, t, "xx" if zlib.crc32(str(k).encode()) % 3 == 1 else lang, str(k)) for k, t, lang, _ in rows]
    schema = "doc_id long, text string, lang string, source string"
    a, b = (sorted(document_languages(spark.createDataFrame(r, schema)).collect()) for r in (rows, changed))
    assert a == b and {r["lang_pred"] for r in a} == {"en", "de"}
    assert all(r["lang_pred"] == rows[r["doc_id"]][2] for r in a)


def test_odd_texts(spark):
    examples = spark.createDataFrame([(1, "the cat and the hat", "en"), (2, "der hund und das haus", "de"), (3, None, "fr"), (4, "x", None)],
                                     "id long, text string, lang string")
    texts = [None, "", "12 !? \n", "the hat", "DAS HAUS", "é", "the cat " * 200_000, "qq"]
    docs = spark.createDataFrame([(k, t, 1, "old", "own") for k, t in enumerate(texts)],
                                 "doc_id long, text string, score int, lang_pred string, `place n` string")
    found = {r["doc_id"]: r for r in identify(docs, fit(examples)).collect()}
    assert [found[k]["lang_pred"] for k in range(5)] == ["und", "und", "und", "en", "de"]
    assert found[5]["lang_pred"] in ("de", "en") and found[6]["lang_pred"] == "en" and not found[6]["ambiguous"]
    assert found[7]["ambiguous"] and found[0]["score"] == 0 and found[6]["place n"] == "own"
    assert {r["lang_pred"] for r in identify(docs, fit(examples.limit(0))).collect()} == {"und"}
    assert {r["lang_pred"] for r in identify(docs, fit(examples.where("id = 1"))).collect()} == {"und", "en"}
    assert identify(docs.limit(0), fit(examples)).collect() == []


def test_margins_do_not_depend_on_where_texts_are_cut():
    weights = np.random.default_rng(4).normal(size=(3, 1 << 16)).astype(np.float32)
    text = np.frombuffer(("some words of a text " * 60_000).encode(), np.uint8)  # several pieces long
    whole = margins(text, np.array([0, len(text)]), weights)
    pair = margins(np.concatenate((text, text[:21])), np.array([0, len(text), len(text) + 21]), weights)
    assert np.allclose(whole[0], pair[0]) and np.allclose(pair[1], margins(text[:21], np.array([0, 21]), weights)[0])
