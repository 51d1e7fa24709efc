"""Token counts of documents without encoding most of their words.

Many vocabulary entries are whole words. ``whole_tokens`` proves once, on the
driver, which of them the tokenizer really encodes as one token. Inside the
tasks such words are only counted; merges run for the other words alone, and
each of these once per worker as long as it is remembered.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strewnfield.llm.token_ids import MAX_WORDS, WordEncoder, slices, split_words


def splits_at_words(specification: str) -> bool:
    """Whether a tokenizer treats each word by itself, so that counts per word add up."""
    parts = json.loads(specification)
    split, model = parts.get("pre_tokenizer") or {}, parts["model"]
    plain = not parts.get("normalizer") and model.get("type") == "BPE" and not model.get("dropout")
    return plain and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")


def whole_tokens(specification: str) -> list[str]:
    """Words that, with the space before them, are proven to be one token."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(specification)
    entries = (tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size()))
    words = [text for text in entries if text.startswith(" ") and len(text.split()) == 1 and not text[1].isspace()]
    encoded = tokenizer.encode_batch(words, add_special_tokens=False)
    return [word[1:] for word, found in zip(words, encoded) if len(found.ids) == 1]


class TokenCounter(dict):
    """Maps a word to its number of tokens; proven whole tokens are in it from the start."""

    def __init__(self, specification: str, whole: Iterable[str], max_words: int = MAX_WORDS) -> None:
        self._whole = dict.fromkeys(whole, 1)
        super().__init__(self._whole)
        self._encoder = WordEncoder(specification, max_words // 8)
        self._max_words = max(max_words, 2 * len(self._whole))

    def __missing__(self, word: str) -> int:
        n_tokens = len(self._encoder[word]) // 4
        if len(word) < 100:
            if len(self) >= self._max_words:
                self.clear()
                self.update(self._whole)
            self[word] = n_tokens
        return n_tokens

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if self._encoder.has_mark(text):
            return len(self._encoder.ids(text)) // 4
        total = 0
        for part in slices(text):
            first, words = split_words(part)
            total += len(self._encoder.ids(first)) // 4 + sum(map(self.__getitem__, words))
        return total


@functools.lru_cache(maxsize=2)
def _worker_counter(specification: str | bytes, whole: tuple[str, ...] | None) -> Callable[[str], int]:
    """Counts the tokens of a text; kept by the Python worker between tasks."""
    if isinstance(specification, bytes):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=specification)
        return lambda text: len(pieces.encode(text))
    if whole is not None:
        return TokenCounter(specification, whole).count
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(specification)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def token_counter(spark: SparkSession, tokenizer_path: str) -> Callable[[Column], Column]:
    """A column function that counts the tokens of whole texts; null counts as empty.

    ``tokenizer_path`` is a file of the tokenizers library (``.json``) or of
    sentencepiece (``.model``). Tokenizers that do not treat words by themselves
    encode every text as a whole.
    """
    with open(tokenizer_path, "rb") as file:
        specification = file.read()
    whole = None
    if not tokenizer_path.endswith(".model"):
        specification = specification.decode()
        whole = tuple(whole_tokens(specification)) if splits_at_words(specification) else None
    # As large as the vocabulary, whatever the corpus.
    shared = spark.sparkContext.broadcast((specification, whole))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _worker_counter(*shared.value)
        return pa.array([counter(text.as_py() or "") for text in texts], pa.int64())

    return lambda text: count(text)


def count_tokens(documents: DataFrame, tokenizer_path: str, max_tokens: int) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``doc_id, text``.

    ``over_limit`` says whether a text has more than ``max_tokens`` tokens. Null
    texts have no bytes and no tokens; null and repeated ids stay, further
    columns are left out, and an empty table gives an empty result.
    """
    count = token_counter(documents.sparkSession, tokenizer_path)
    text = F.coalesce("text", F.lit(""))
    counted = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
