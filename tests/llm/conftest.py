import pytest


@pytest.fixture
def docs(spark):
    """Build documents from rows ``(doc_id, text, lang, source)``; shorter rows are filled up."""
    def build(rows):
        full = [(*r, *("en", "web")[len(r) - 2:], len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")
    return build
