import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs, with extra columns."""

    def build(rows):
        full = [(i, text, "en", f"src{k % 3}", None if text is None else len(text)) for k, (i, text) in enumerate(rows)]
        return spark.createDataFrame(full, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(3)

    return build
