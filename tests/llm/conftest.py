import pytest

ODD_TEXTS = [None, "", "   \n\t", "42 !!", "One", "one two three", "Ünïcode wörds – naïve café 日本語 text 😀 here", "z" * 5000]


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from texts; made up, with further columns whose names clash with results."""

    def build(texts, ids=None):
        ids = ids or list(range(len(texts)))
        rows = [(i, t, "x", f"src{n % 3}", 0, "clash", "clash", "clash") for n, (i, t) in enumerate(zip(ids, texts))]
        kinds = "doc_id bigint, text string, lang string, source string, n_chars bigint, items string, ids string, fp string"
        return spark.createDataFrame(rows, kinds).repartition(3)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS
