"""Each stage of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.llm.conftest import made_up_texts

PROSE = made_up_texts(8, seed=9)


@pytest.fixture(scope="module")
def texts(spark):
    passage = "\n".join(PROSE[0][i:i + 60] for i in range(0, 300, 60))
    rows = [(1, PROSE[1]), (2, PROSE[1]), (3, "too short"), (4, None), (5, f"{PROSE[2]}\n{passage}"), (6, f"{PROSE[3]}\n{passage}\nend"),
            (7, "same word " * 200), (8, PROSE[4]), (8, PROSE[5]), (None, PROSE[6])]
    return spark.createDataFrame(rows, "doc_id long, text string")


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_poor_documents_go(spark, texts):
    assert ids(pipeline.good_documents(spark, texts, "")) == [1, 2, 5, 6, 8, 8, None]


def test_repeated_passages_go_and_lengths_follow(spark, texts):
    docs = texts.withColumn("n_chars", F.char_length("text"))
    cut = pipeline.without_repeated_lines(spark, docs, "")
    assert cut.dtypes == docs.dtypes
    rows = {r.doc_id: r for r in cut.collect()}
    assert rows[6].text.startswith(PROSE[3]) and PROSE[0][:60] not in rows[6].text and PROSE[0][:60] in rows[5].text
    assert rows[6].n_chars == len(rows[6].text) and rows[4].text is None
    assert pipeline.without_repeated_lines(spark, texts, "").columns == texts.columns


def test_one_document_of_a_group_stays_and_two_texts_of_one_id(spark, texts):
    kept = pipeline.one_of_near_duplicates(spark, texts.where("doc_id IS NULL OR doc_id NOT IN (3, 4)"), "")
    assert ids(kept) == [1, 5, 6, 7, 8, 8, None]


def test_all_tokens_are_packed(spark, texts):
    pieces = pipeline.packed(spark, texts, "")
    assert ids(pieces.where("start = 0")) == ids(texts)


def test_stages_follow_one_another(spark, texts, tmp_path):
    texts.write.parquet(str(tmp_path / "documents.parquet"))
    result = pipeline.run(spark, str(tmp_path))
    assert ids(result.where("start = 0")) == [1, 5, 6, 8, 8, None]
    assert [name for name, _ in pipeline.STAGES] == ["quality rules", "line dedup", "near duplicates", "packing"]
