"""A small table of odd documents that every operator must take."""

import pytest

# Made up for the tests: prose, copies, a near copy, junk and odd rows.
PROSE = "the quick brown fox jumps over the lazy dog while seven old sailors watch from a quiet harbour wall and count the waves"
ODD_DOCUMENTS = [
    (1, PROSE, "en", "a"), (2, PROSE, "en", "a"), (3, PROSE + " again", "en", "b"), (3, PROSE + " again", "en", "b"),
    (4, None, "en", "b"), (5, "", None, None), (None, "short text", None, "c"), (6, " \n\t ", "en", "c"),
    (7, "één café 日本語 😀 naïve\n" * 3, "fr", "c"), (8, "word " * 40000, "en", "a"), (9, "x" * 100000, "en", None),
    (10, "one two three four five six seven eight nine ten eleven twelve", "de", "d"),
]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    return spark.createDataFrame(ODD_DOCUMENTS, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def sample_documents(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/documents.parquet")
