"""The corpus pipeline on a small corpus made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, texts, toxic, items):
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(toxic, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)

    def text(n=60):
        return [rng.choice("bcdfgklm") + rng.choice("aeiou") + rng.choice("bcdfgklmnprst") + rng.choice("aeiou") for _ in range(n)]

    texts, labels = [], []
    for i in range(300):
        own = text()
        if i % 3 == 0:
            own[5:50:9] = ["zwoxer"] * 5  # stands for an insult
        texts.append((i, " ".join(own)))
        labels.append((i, 1, int(i % 3 == 0)))
    item = " ".join(text(30))
    copy, secret = " ".join(text()), "password=" + "a1b2c3d4" * 3  # not a real secret
    texts += [(400, copy), (401, copy), (402, " ".join(text()) + " " + item), (403, " ".join(text()) + f" {secret} end"), (404, None)]
    write(spark, str(tmp_path), texts, labels, [(1, item)])

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = {i for i in range(300) if i % 3}
    assert clean <= set(left["toxicity"]) and not {i for i in range(0, 300, 3)} & set(left["toxicity"])
    assert set(left["toxicity"]) - set(left["near duplicates"]) == {401}
    assert set(left["near duplicates"]) - set(left["benchmark decontamination"]) == {402}
    assert set(left["secrets"]) == set(left["benchmark decontamination"]) and secret not in left["secrets"][403]
    assert {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == left["mixture"]
    assert left["mixture"].items() <= left["secrets"].items()


@pytest.mark.parametrize("texts", [[], [(1, "one two three"), (2, None), (3, "")]])
def test_without_labels_or_documents(spark, tmp_path, texts):
    write(spark, str(tmp_path), texts, [], [])
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= {1}
