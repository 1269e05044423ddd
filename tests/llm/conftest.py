import pytest

ODD_TEXTS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \n\t ", None, "a"),
    (4, "12 + 34 = 46 !!", "en", "b"),
    (5, "one", "en", "a"),
    (6, "The cat and the dog sat by the door of the house. " * 12, "en", "a"),
    (7, "The cat and the dog sat by the door of the house. " * 12, "en", "b"),
    (7, "The cat and the dog sat by the door of the house. " * 12, "en", "b"),
    (8, "Der Hund und die Katze liegen vor der Tür und schlafen in der Sonne.", "de", "a"),
    (9, "x" * 50_000 + " é 漢字 \U0001f600 <|endoftext|>", None, "c"),
    (None, "a row without an id", "en", "a"),
]

# Columns whose names the operators might use themselves.
CLASHES = ("row", "id", "quality", "about", "print", "fingerprint", "component_id", "words", "shard", "size")


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Stored documents with NULLs, empty and long texts, repeated rows and clashing column names."""
    rows = [(i, t, lang, source, len(t or ""), *["x"] * len(CLASHES)) for i, t, lang, source in ODD_TEXTS]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHES)
    path = str(tmp_path_factory.mktemp("docs") / "odd")
    spark.createDataFrame(rows, schema).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("doc_id = -1")
