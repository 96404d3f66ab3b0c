"""Every stage of the corpus pipeline on odd rows, one after the other."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

import corpus_pipeline
from tidewater.llm import exact_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, _id string, row string, digest string, text_sha256 string, _counted int"


def made_up_tables():
    """Made-up texts, a third of the labelled ones with an invented rude word."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choices("abcdefgh", k=5))
    texts = {i: " ".join(word() for _ in range(60)) + (" blorp" * 6 if i % 3 == 0 else "") for i in range(90)}
    clean = " ".join(word() for _ in range(100))
    copies = {200: clean, 201: clean.replace(" ", "  "), 202: clean + " end", 203: "mail me at someone@example.org now", 204: None, 205: "", 206: "\u00e9 " * 4000}
    rows = [(i, text, "x", None, None if text is None else len(text), "a", None, "c", "d", i) for i, text in (texts | copies).items()]
    rows.append((203, "another text with an id that is taken", *rows[-1][2:]))
    rows.append((None, "a text without an id", None, None, None, None, None, None, None, None))
    return rows, [(i, int(i % 3 == 0)) for i in range(90)]


def test_stages_on_odd_rows(spark, tmp_path):
    rows, labels = made_up_tables()
    documents = spark.createDataFrame(rows + rows[1:2], SCHEMA)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)), "stage")
        kept[name] = docs.collect()
        if name != "packing":
            assert docs.columns == documents.columns
    ids = {name: Counter(r.doc_id for r in found) for name, found in kept.items()}
    clean = {i for i in range(90) if i % 3}
    assert clean <= set(ids["toxicity"]) and len([i for i in ids["toxicity"] if i in range(0, 90, 3)]) <= 3
    assert ids["toxicity"][1] == 2 and ids["exact copies"][1] == 1
    assert [i for i in (200, 201, 202, 204, 205) if ids["exact copies"][i]] == [201, 202, 204]
    assert len([i for i in (201, 202) if ids["near copies"][i]]) == 1
    assert ids["near copies"][203] == 2 and ids["near copies"][None] == 1 and clean <= set(ids["near copies"])
    redacted = [r.text for r in kept["personal data"] if r.doc_id == 203]
    assert sorted(redacted) == ["another text with an id that is taken", "mail me at [email] now"]
    assert set(ids["packing"]) == set(ids["personal data"])


def test_stages_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_stages_get_few_texts_at_a_time(spark, tmp_path, monkeypatch):
    """Rows with whole texts go to Python a thousand at a time, so that tasks need little memory."""
    spark.range(0, 2_500, 1, 1).selectExpr("id AS doc_id", "'a text' AS text").write.parquet(f"{tmp_path}/documents.parquet")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.num_rows]})

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", lambda spark, docs, data_dir: docs.mapInArrow(sizes, "size bigint"))])
    assert sorted(r.size for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [500, 1_000, 1_000]


def test_one_row_of_each_group_of_exact_copies_stays(spark):
    rows = [(1, "a b"), (2, "ab"), (2, "ab"), (3, None), (4, ""), (5, "c"), (5, "c"), (None, "d"), (6, "a  b")]
    left = exact_text.remove_exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as _hash", "2 as _digest"))
    assert left.columns == ["doc_id", "text", "_hash", "_digest"]
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted([(6, "a  b"), (3, None), (5, "c"), (None, "d")], key=str)
