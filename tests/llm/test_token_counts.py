import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strewnfield.llm.token_counts import TokenCounter, count_tokens, whole_tokens

PIECES = ["the", " the", "The", " ", "  ", "\n", "word,", "!!", "don't", "漢字", " é", "12", "***", "\x1c", "\t", "\n\n", "&&&\n"]


@pytest.fixture(scope="module")
def both(tokenizer_path):
    with open(tokenizer_path, encoding="utf-8") as file:
        specification = file.read()
    return TokenCounter(specification, whole_tokens(specification), max_words=100), Tokenizer.from_str(specification)


@settings(max_examples=300, deadline=None)
@given(text=st.lists(st.sampled_from([*PIECES, "<|endoftext|>"]) | st.text(max_size=5), max_size=30).map("".join))
def test_counts_are_those_of_the_whole_text(both, text):
    counter, tokenizer = both
    assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_only_words_that_stay_whole_are_proven(both):
    counter, tokenizer = both
    proven = [word for word, n_tokens in counter._whole.items() if n_tokens == 1]
    assert len(proven) > 20_000 and "the" in proven
    assert all(len(found.ids) == 1 for found in tokenizer.encode_batch([" " + word for word in proven]))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_awkward_rows_with_each_kind_of_tokenizer(spark, odd_documents, odd_rows, no_documents, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        encode = SentencePieceProcessor(model_file=path).encode
    else:
        tokenizer = Tokenizer.from_file(path)
        encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    expected = [(row[0], len((row[1] or "").encode()), len(encode(row[1] or ""))) for row in odd_rows]
    found = count_tokens(odd_documents, path, max_tokens=5)
    assert sorted(map(str, found.collect())) == sorted(map(str, (found_row(spark, *row) for row in expected)))
    assert count_tokens(no_documents, path, max_tokens=5).count() == 0


def found_row(spark, doc_id, n_bytes, n_tokens):
    from pyspark.sql import Row

    return Row(doc_id=doc_id, n_bytes=n_bytes, n_tokens=n_tokens, over_limit=n_tokens > 5)
