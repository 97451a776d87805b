import pytest

#: Invented texts with awkward rows: null, empty, no letters, repeated rows, repeated ids, a very long text.
ODD = [
    (1, None, "en"), (2, "", "en"), (3, "   \n\t ", None), (4, "12 + 7 !!", "en"), (5, "Same words again.", "en"),
    (5, "Same words again.", "en"), (6, "Same words again.", None), (None, "No id here, but some words.", "en"),
    (7, "long text " * 20_000, "en"), (8, "Ünïcödé 語 🙂 <|endoftext|> x", "de"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Awkward documents with extra columns whose names operators use themselves."""
    rows = [(i, t, lang, "x", i, 0.5, "y") for i, t, lang in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, doc string, id long, score double, same string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("false")
