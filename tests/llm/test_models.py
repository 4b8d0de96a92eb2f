"""Classifiers and the URL filter: held-out accuracy on made-up rows, odd rows, and rules."""

import random
import zlib

import pyarrow as pa
import pytest

from ledgerkit.llm import language, toxicity, url_filter

CLEAN = "river stone cloud meadow window garden table morning letter music".split()
RUDE = ["blorptard", "zugface"]  # made-up insults
LANGUAGES = {"aa": "katu mira solen tavi", "bb": "schrom pflug krantz strumpf", "cc": "ouille eaux bleue trois"}


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(2)
    rows = []
    for k in range(600):
        words = rng.choices(CLEAN, k=rng.randrange(5, 60))
        toxic = int(rng.random() < 0.25)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(RUDE)
        rows.append((k, " ".join(words), toxic))
    return rows


def test_toxicity_on_held_out_rows(spark, labelled):
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in labelled] + [(9000, None, "x"), (9001, "", "x"), (None, "zugface", "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in labelled] + [(1, None), (None, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity(docs, labels).collect()}
    assert len(got) == len(labelled) + 3
    held = [(i, y) for i, _, y in labelled if zlib.crc32(str(i).encode()) % 5 == 0]
    assert {i for i, r in got.items() if r.held_out and i is not None and i < 9000} == {i for i, _ in held}
    assert sum(got[i].predicted == y for i, y in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    assert got[9000].predicted == got[9001].predicted == 0 and got[None].predicted == 1


def test_toxicity_without_labels(spark, labelled):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity.toxicity(docs, labels).collect()} == {0.5}


def test_language_on_held_out_rows(spark):
    rng = random.Random(4)
    rows = [(k, " ".join(rng.choices(LANGUAGES[lang].split(), k=rng.randrange(1, 40))), lang)
            for k, lang in enumerate(rng.choices([*LANGUAGES], k=500))]
    odd = [(9000, None, "aa"), (9001, "123 !? ", "aa"), (9002, "katu mira", None), (None, "krantz krantz", "bb")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.languages(docs).collect()}
    held = [(i, lang) for i, _, lang in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    assert all(got[i].held_out for i, _ in held)
    assert sum(got[i].lang_pred == lang for i, lang in held) >= 0.98 * len(held)
    assert [got[i].lang_pred for i in (9000, 9001, 9002, None)] == ["und", "und", "aa", "bb"]
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language.languages(docs.filter("lang is null"))
    assert [r.lang_pred for r in nothing.collect()] == ["und"]


def test_url_rules(spark):
    expected = [
        ("http://a.example.org/es/1", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("https://EXAMPLE.org/en/12?x=/es/", "example.org", "/en/12", "example.org/en/1", "block"),
        ("https://example.org/en/2#top", "example.org", "/en/2", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://b.com/fr/x://y", "b.com", "/fr/x://y", "com/fr/", "allow"),
        ("ftp://b.com/de/", "b.com", "/de/", "com/de/", "block"),
        ("http://org", "org", "", None, None), ("http://b.com?/fr/", "b.com", "", None, None),
        ("no scheme", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None)]
    pages = spark.createDataFrame([(k, e[0], "x") for k, e in enumerate(expected)], "page_id long, url string, host string")
    for r in url_filter.judge_urls(pages).collect():
        _, host, path, rule, verdict = expected[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict in ("allow", "block") if verdict is None else r.verdict == verdict


def test_url_model_on_held_out_urls():
    good = [f"http://x{k % 97}.library.net/book/{k}" for k in range(600)]
    bad = [f"http://cheap-pills{k % 89}.net/buy?now={k}" for k in range(600)]
    model = url_filter.fit(pa.array(good[:400]), pa.array(bad[:400]))
    assert (model.difference(pa.array(good[400:])) <= model.margin).mean() > 0.98
    assert (model.difference(pa.array(bad[400:])) > model.margin).mean() > 0.98


def test_url_filter_without_examples(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x")], "page_id long, url string")
    assert url_filter.judge_urls(pages).first().verdict == "allow"
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
