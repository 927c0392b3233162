import pytest

import corpus_pipeline
from tallyloom.llm.corpus import read_documents
from tallyloom.sources import scratch
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    generate_text,
    write_corpus,
)


def iter_stage_results(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        docs = scratch.materialize(stage(spark, docs, ""))
        yield docs


def test_each_stage_removes_expected_content(spark):
    clean = generate_text(300, 1)
    original = generate_text(300, 2)
    passage = generate_text(90, 3)
    texts = [
        clean,
        "too short",
        original,
        original.replace(" ", "  "),
        replace_random_words(original, 1, 4),
    ]
    texts += [
        f"{generate_text(200, 5)}X{passage}",
        f"{generate_text(200, 6)}Y{passage}",
    ]
    rows = [(doc_id, text, len(text)) for doc_id, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    results = [sorted(result.collect()) for result in iter_stage_results(spark, docs)]
    assert [[row.doc_id for row in result] for result in results] == [
        [0, 2, 3, 4, 5, 6],
        [0, 2, 4, 5, 6],
        *[[0, 2, 5, 6]] * 3,
    ]
    expected_texts = [
        clean,
        original,
        f"{generate_text(200, 5)}X",
        f"{generate_text(200, 6)}Y",
    ]
    assert [row[1:] for row in results[3]] == [
        (text, len(text)) for text in expected_texts
    ]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_columns_of_edge_case_rows(spark, odd_dir, name):
    docs = read_documents(spark, odd_dir)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, odd_dir)
    rows = result.collect()
    assert result.dtypes == docs.dtypes and 0 < len(rows) < docs.count()
    assert {row[2:] for row in rows} == {tuple(CONFLICTING_COLUMNS)}
    expected_copies = {
        "quality_rules": 2,
        "exact_dedup": 1,
        "near_dedup": 1,
        "passage_dedup": 0,
    }[name]
    ids = [row.doc_id for row in rows]
    assert (ids.count(2**40), ids.count(-7)) == (expected_copies, 2) and None in ids


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).count() == 0
