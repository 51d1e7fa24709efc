import os

import pytest

#: Made-up rows of every awkward kind: no id, no text, no words, very long,
#: repeated, and columns whose names operators use themselves.
SCHEMA = "doc_id long, text string, source string, n_chars long, score double, length int, row string, fingerprint string, tokens string"


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _rows():
    texts = [
        (None, "a text without an id"), (1, None), (2, ""), (3, " \n\t "), (4, "the same row twice"), (4, "the same row twice"),
        (5, "long words and short ones, again and again. " * 6000), (6, "x"), (7, "a text  with\n two spaces , and é ü 漢字"), (8, "the same row twice"),
    ]
    return [(i, text, "s", 0, 1.0, 2, "r", "f", "t") for i, text in texts]


@pytest.fixture(scope="session")
def odd_rows():
    return _rows()


@pytest.fixture(scope="session")
def odd_documents(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
