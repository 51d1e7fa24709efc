from array import array

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strewnfield.llm import token_ids

PIECES = ["the", " ", "  ", "\n", "word,", "don't", "漢字", "é", "12", "***", "<|endoftext|>", "\x1c", " ", ".", "THE", "\t"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PIECES) | st.text(max_size=5), max_size=30).map("".join))
def test_ids_are_those_of_the_whole_text(tokenizer_path, text):
    encoder = token_ids.worker_encoder(open(tokenizer_path, encoding="utf-8").read())
    expected = Tokenizer.from_file(tokenizer_path).encode(text, add_special_tokens=False).ids
    assert array("I", encoder.ids(text)).tolist() == expected


def test_long_texts_are_sliced_between_words(tokenizer_path, monkeypatch):
    monkeypatch.setattr(token_ids, "SLICE_CHARS", 50)
    text = "some words, in a row.\nAnd  more of them " * 40
    encoder = token_ids.WordEncoder(open(tokenizer_path, encoding="utf-8").read(), max_words=3)
    assert array("I", encoder.ids(text)).tolist() == Tokenizer.from_file(tokenizer_path).encode(text).ids
