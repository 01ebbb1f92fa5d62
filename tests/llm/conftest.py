import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls in every column, repeated rows, white space, an extra column with an internal name."""
    long = " ".join(f"word{i % 977}" for i in range(30_000))
    rows = [(1, "Hello  big World's 12½ <|endoftext|> x"), (2, None), (3, ""), (None, "no id"), (5, "ties"), (5, "ties"), (7, "tab\there \n\n end "), (8, long), (9, "Ünï ΣΑΣ 日本 😀"), (10, " \n\t ")]
    return spark.createDataFrame([(i, t, None if k % 3 else "en", None if k % 4 else "web", k) for k, (i, t) in enumerate(rows)], "doc_id long, text string, lang string, source string, id int")
