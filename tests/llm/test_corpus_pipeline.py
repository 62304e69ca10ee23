"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import corpus_pipeline


def test_without_labels_no_document_counts_as_toxic(spark, scratch):
    docs = spark.createDataFrame([(1, "a quiet town"), (2, None), (None, "a river")], "doc_id long, text string")
    labels = [(1, None), (7, 1)]
    for name, rows in (("empty", []), ("unusable", labels)):
        spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(f"{scratch}/{name}/labels.parquet")
        kept = corpus_pipeline.drop_toxic(spark, docs, f"{scratch}/{name}")
        assert kept.columns == docs.columns
        assert sorted(kept.collect(), key=str) == sorted(docs.collect(), key=str)


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    near = "the river ran past a quiet town where people met to trade bread cloth and news of far places " * 3
    rows = [(1, near, "a"), (1, near, "b"), (1, near + "today", "a"), (None, near, "a"),
            (2, "seen once under this id", "a"), (2, "another text under this id", "a"),
            (None, "no id but two copies", "a"), (None, "no id but two copies", "a"), (None, "no id and no copy", "a"),
            (3, None, "a"), (3, None, "a"), (None, " ", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = [tuple(r) for r in kept.collect()]
    assert sum((r[1] or "").startswith(near) for r in found) == 1
    expected = rows[4:7] + rows[8:]
    assert sorted((r for r in found if not (r[1] or "").startswith(near)), key=str) == sorted(expected, key=str)


def test_all_stages_on_documents_with_odd_columns(spark, scratch):
    """Made-up documents with copies, a shared passage, a benchmark item, and column names that clash or hold dots."""
    words = [f"word{k}" for k in range(400)]
    passage, item = " ".join(words[:30]), " ".join(words[350:370])
    texts = [" ".join(words[100:180]), " ".join(words[100:180]), f"{passage} one {' '.join(words[200:240])}", f"a {' '.join(words[250:290])} {passage}",
             f"here {item} there", "short", None, ""]
    rows = [(k, text, "a" if k % 2 else None, 0, 5) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, taken_words int, `a.b` int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).checkpoint()
        assert docs.columns == ["doc_id", "text", "source", "taken_words", "a.b"]
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert left["near duplicates"].keys() == {0, 2, 3, 4, 5, 6, 7}
    assert left["repeated passages"][2] == texts[2] and passage.split()[5] not in left["repeated passages"][3]
    assert left["benchmark passages"][4].split() == ["here", "there"]

    mixed = corpus_pipeline.run(spark, scratch)
    assert mixed.columns == ["doc_id", "text", "source", "taken_words", "a.b", "taken_words_", "taken_slots"]
    assert {r.doc_id for r in mixed.collect()} <= {0, 2, 3, 4, 5} and mixed.count()
