import pytest

DOCS = "doc_id long, text string, n_words string, component string"


@pytest.fixture
def docs(spark):
    """Makes documents with two further columns whose names operators use for their own."""
    return lambda rows: spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)


@pytest.fixture
def odd_rows():
    """Made-up rows: null id, null, empty and blank text, a repeated row, one very long text."""
    long_text = " ".join(f"word{i % 7919}x{i}" for i in range(60_000))
    return [(None, "no id here"), (1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "same row"), (5, "same row"), (6, long_text)]
