"""The corpus pipeline as a whole, on made-up documents with planted cases."""

import random

import pytest

import corpus_pipeline
from armature.sources.tables import table_path

LETTERS = {"xx": "aeioulnr", "yy": "krtszumb"}


def prose(seed, language="xx", count=60):
    """Words of a made-up language, 300 in all, so that texts of one share their n-grams."""
    rng = random.Random(language)
    vocabulary = ["".join(rng.choices(LETTERS[language], k=rng.randint(3, 8))) for _ in range(300)]
    return random.Random(seed).choices(vocabulary, k=count)


@pytest.fixture
def corpus(spark, tmp_path):
    def write(rows, items=((1, "none of these"),)):
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(table_path(str(tmp_path), "documents"))
        spark.createDataFrame(items, "item_id long, text string").write.parquet(table_path(str(tmp_path), "benchmark"))
        return str(tmp_path)

    return write


def test_each_stage_takes_out_what_it_should(spark, corpus):
    rows = [(i, " ".join(prose(i, "xy"[i % 2] * 2)), "xy"[i % 2] * 2, "ab"[i % 2], 0) for i in range(200)]
    item = " ".join(prose(5000, count=30))
    near = prose(0)
    near[30] = "changed"
    shared = " ".join(prose(6000, count=12))
    planted = [
        (900, "ъщжю ыэъй " * 20, None, "a", 0),  # unknown language
        (901, " ".join(near), "xx", "a", 0),  # nearly document 0
        (902, " ".join(prose(7001, count=20)) + f" {item} " + " ".join(prose(7002, count=20)), "xx", "a", 0),  # holds a benchmark item
        (903, " ".join(prose(7003)) + "\n" + shared, "xx", "a", 0),
        (904, " ".join(prose(7004)) + "\n" + shared, "xx", "a", 0),  # repeats a line
        (905, None, None, None, None), (906, "", "xx", "b", 0),
    ]
    found = corpus_pipeline.run(spark, corpus(rows + planted, ((1, item),))).toPandas()
    kept = set(found["doc_id"])
    assert not kept & {900, 901, 902, 905, 906}
    assert len(kept & set(range(200))) > 150
    assert all(shared not in text for text in found.loc[found["doc_id"] == 904, "text"])


def test_documents_without_labels_are_kept(spark, corpus):
    rows = [(i, " ".join(prose(i)), None, "a", 0) for i in range(30)]
    assert corpus_pipeline.run(spark, corpus(rows)).count() > 0
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.known_language(spark, docs, "").count() == 30
