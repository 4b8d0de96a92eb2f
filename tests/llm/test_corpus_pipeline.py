"""The corpus pipeline from end to end on a small made-up corpus."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(8)
    words = [f"{a}{b}{c}" for a in "bdgklm" for b in "aeiou" for c in "nrst"]
    texts = {k: " ".join(rng.choices(words, k=80)) for k in range(200)}
    rude = set(range(0, 60, 2))  # "zugface" is a made-up insult
    for k in rude:
        texts[k] += " zugface"
    passage, item = " ".join(rng.choices(words, k=55)), " ".join(rng.choices(words, k=40))
    for k in (101, 103, 105):
        texts[k] += "\n" + passage
    texts[201] = texts[111] + " changed"
    texts[113] += " " + item
    texts[202], texts[203] = None, ""
    texts[115] += "\n" + passage
    texts[204] = texts[115]
    folder = str(tmp_path)
    rows = [(k, t, "aa", "made up", len(t or "")) for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k in rude)) for k in range(150)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == docs.columns
        result.write.parquet(f"{folder}/{len(kept)}")
        docs = spark.read.parquet(f"{folder}/{len(kept)}")
        kept[name] = {r.doc_id: r for r in docs.collect()}
    toxic, lines, near, leaks, tokens = kept.values()
    assert set(toxic) == set(texts) - rude
    assert set(lines) == set(toxic) - {204} and [k for k in (101, 103, 105, 115) if passage in lines[k].text] == [101]
    assert set(near) == set(lines) - {201}
    assert set(leaks) == set(tokens) == set(near) - {113}
    assert tokens[203].n_tokens == 0 and tokens[101].n_tokens > 80
