"""Every stage of the corpus pipeline on odd documents, and the whole of it."""

import pytest

import corpus_pipeline as pipeline

STAGES = dict(pipeline.STAGES)


@pytest.fixture(scope="module")
def clashing(odd_documents):
    """Odd documents, one of a language without text, with columns named like those the stages make."""
    return odd_documents.selectExpr("doc_id", "text", "if(doc_id = 5, 'xx', lang) AS lang", "source", "CAST(char_length(text) AS long) AS n_chars",
                                    "1 AS words", "2 AS kept", "3 AS log_ppl", "4 AS candidates", "5 AS personal", "6 AS base_failed")


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stages_return_the_columns_of_documents(spark, clashing, no_documents, sf_small, name):
    kept = STAGES[name](spark, clashing, sf_small)
    assert kept.columns == clashing.columns
    assert {tuple(r)[5:] for r in kept.collect()} <= {(1, 2, 3, 4, 5, 6)}
    assert STAGES[name](spark, no_documents, sf_small).count() == 0


def test_quality_rules_drop_short_and_repetitive_texts(spark, clashing, sf_small):
    kept = {r.doc_id for r in STAGES["quality rules"](spark, clashing, sf_small).collect()}
    assert {1, 2, 10} <= kept and not kept & {None, 4, 5, 6, 8}


def test_one_document_of_each_group_stays(spark, clashing, sf_small):
    kept = [r.doc_id for r in STAGES["near duplicates"](spark, clashing, sf_small).collect()]
    assert len([i for i in kept if i in (1, 2, 3)]) == 1 and {7, 8, 9, 10} <= set(kept)


def test_encoding_counts_tokens(spark, clashing, no_documents, sf_small):
    rows = STAGES["token encoding"](spark, clashing, sf_small).collect()
    assert len(rows) == clashing.count() and all(r.n_tokens == len(r.ids) for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (4, 5)} == {0}
    assert STAGES["token encoding"](spark, no_documents, sf_small).count() == 0


def test_the_whole_pipeline(spark, sf_small):
    encoded = pipeline.run(spark, sf_small)
    assert {"doc_id", "ids", "n_tokens"} <= set(encoded.columns) and encoded.where("n_tokens > 0").count() > 0
