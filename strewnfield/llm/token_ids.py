"""Exact token ids at a fraction of the usual cost, for use inside Spark tasks.

A byte-level BPE tokenizer never joins a word with the one before it: a space
or newline before a word starts a new token. ``WordEncoder`` therefore asks the
tokenizers library once for each word and remembers the answer, so that the
frequent words of a corpus are encoded once per worker and not once per use.
The ids are those of encoding the whole text.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Words that one worker remembers: about 100 MB.
MAX_WORDS = 400_000
#: Long texts are encoded in slices of about so many characters.
SLICE_CHARS = 1 << 20

# Spaces and newlines that no word follows; texts without them are split faster.
_LOOSE_SPACE = re.compile(r" (?!\S)")
_LOOSE_NEWLINE = re.compile(r"\n(?!\S)")
_WORD_START = re.compile(r"(?=[ \n]\S)")
# Signs that always end a run of letters.
_SIGNS = '.,;:!?*#$%&()"'


def _byte_characters() -> dict[int, str]:
    """The character that byte-level vocabularies print for each byte.

    Printable Latin-1 characters stand for themselves, the others for
    characters from code point 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder(dict):
    """Maps a word to its ids as bytes.

    The key is the word without its leading space; a word that begins a line
    keeps its newline.
    """

    def __init__(self, specification: str, max_words: int = MAX_WORDS) -> None:
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(specification)
        self._merge = self._tokenizer.model.tokenize
        self._marks = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._characters = _byte_characters()
        self._endings: dict[str, bytes] = {}
        self._max_words = max_words

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _encode(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str) -> bytes:
        """Ids of letters with at most one space before them: one run of merges."""
        shown = word.encode().decode("latin-1").translate(self._characters)
        return array("I", [token.id for token in self._merge(shown)]).tobytes()

    def _ending(self, signs: str) -> bytes:
        if signs not in self._endings:
            if len(self._endings) >= 1000:
                self._endings.clear()
            self._endings[signs] = self._encode(signs)
        return self._endings[signs]

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_SIGNS)
        letters = stem[1:] if stem[:1] == "\n" else stem
        if not letters.isalpha():
            ids = self._encode(word if word[:1] == "\n" else " " + word)
        elif len(stem) < len(word):
            ids = self[stem] + self._ending(word[len(stem) :])
        elif letters is stem:
            ids = self._letters(" " + word)
        else:
            ids = self._ending("\n") + self._letters(letters)
        if len(word) < 100:
            if len(self) >= self._max_words:
                self.clear()
            self[word] = ids
        return ids

    def has_mark(self, text: str) -> bool:
        """Whether a text holds the string of an added token, such as an end mark."""
        return any(mark in text for mark in self._marks)

    def ids(self, text: str | None) -> bytes:
        """The ids of a whole text as unsigned 32-bit integers; null counts as empty."""
        if not text:
            return b""
        if self.has_mark(text):
            return self._encode(text)
        return b"".join(self._parts(text))

    def _parts(self, text: str) -> Iterator[bytes]:
        for part in slices(text):
            first, words = split_words(part)
            if first:
                yield self._encode(first)
            yield b"".join(map(self.__getitem__, words))


def split_words(text: str) -> tuple[str, list[str]]:
    """What stands before the first word start, and the words from there on as ``WordEncoder`` keys."""
    if _LOOSE_SPACE.search(text) or _LOOSE_NEWLINE.search(text):
        first, *words = _WORD_START.split(text)
        return first, [word.removeprefix(" ") for word in words]
    first, *words = text.replace("\n", " \n").split(" ")
    return first, words


def slices(text: str) -> Iterator[str]:
    """Parts of a text, each but the first beginning with the space or newline before a word."""
    begin = 0
    while len(text) - begin > SLICE_CHARS:
        cut = _WORD_START.search(text, begin + SLICE_CHARS)
        if not cut:
            break
        yield text[begin : cut.start()]
        begin = cut.start()
    yield text[begin:]


@functools.lru_cache(maxsize=2)
def worker_encoder(specification: str) -> WordEncoder:
    """The encoder of this Python worker; it outlives the task."""
    return WordEncoder(specification)


def share_tokenizer(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    """Send a tokenizer file (a few MB) to the executors, which need no copy of it."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
