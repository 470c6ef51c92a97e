"""Rows that the tests of corpus operators share."""

import pytest

#: Made-up odd texts: empty, blank, beyond the basic plane, control characters, long runs.
ODD_TEXTS = [None, "", " \t\n ", "a", "\U0001F600 \U0001F600x", "\x1c \x85     end", "x" * 3000, "a b " * 900,
             "Ünïcödé façade\r\nline\n\nline\n", "1 22 333", "line\nline\nother\nline "]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, with a repeated row, a repeated id, a missing id and extra columns named like results."""
    rows = [(i, t, "en", "s", -1, "extra") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], (4, "other text of the same id", None, None, -1, "extra"), (None, "no id", "en", "s", None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_tokens int, fp string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("1 = 0")


@pytest.fixture(scope="session")
def documents(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")
