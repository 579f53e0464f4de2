import pytest

DOCUMENT = "doc_id long, text string, lang string, source string"


@pytest.fixture()
def documents(spark):
    """Builds a table of documents from (doc_id, text[, lang[, source]]) rows, with columns named like internal ones."""

    def build(*rows):
        filled = [(*r, *("en", "a")[len(r) - 2:]) for r in rows]
        table = spark.createDataFrame(filled, DOCUMENT)
        return table.selectExpr("*", "'x' as hash", "'y' as key", "1 as fingerprint", "2 as keep_id", "3 as score", "4 as id")

    return build
