import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Makes a documents table from (doc_id, text) pairs or full rows."""

    def make(rows):
        full = [(*r, "en", "src0", len(r[1] or ""))[:5] if len(r) == 2 else r for r in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(3)

    return make
