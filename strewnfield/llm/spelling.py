"""Group spelling variants: words that differ in one letter, and the common form of each.

The words form a trie whose edges are a distributed table. A state is a word,
a node and what is left of the word behind one edit. Level by level, the
states are joined with the table, and those whose path leaves the trie drop out;
a state that ends where a word ends has found a neighbour.

- A node is numbered by the letters on its path, each mixed with its depth, under
  exclusive or. So the numbers of later nodes are known in advance, and levels can
  grow: 2, 4, 8, ... letters at once. Long words take few levels.
- Edits in the back half of a word start from deep nodes, which have few edges.
  Edits in its front half do the same in a second trie of the reversed words.
- Node numbers only select; the words of each pair are compared at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strewnfield.session import require_checkpoint_dir

#: Letters of the Latin-1 range; the two signs between them count as letters.
LETTERS = r"A-Za-zÀ-ÿ"
_END = 1 << 21  # above all code points
#: Rows that go to Spark at once.
_ROWS = 50_000
_A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, _A_TO_Z, _A_TO_Z.lower())


def words_of(text: Column, min_letters: int) -> Column:
    """Array of the whole runs of at least ``min_letters`` letters, A to Z in lower case."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(f"[{LETTERS}]{{{min_letters},}}"), 0)


def _mixed(letters: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
    """An evenly spread 64-bit number for a letter at a depth."""
    x = letters * np.uint64(0x9E3779B97F4A7C15) + np.asarray(depth, "u8") * np.uint64(0xD1B54A32D192ED03)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Paths:
    """The paths of equally long words through one of the two tries."""

    def __init__(self, letters: np.ndarray, reverse: bool) -> None:
        self.length = letters.shape[1]
        self.first_edit = self.length // 2 if reverse else -(-self.length // 2)
        ended = np.full((len(letters), self.length + 1), _END, "u8")
        ended[:, :-1] = letters[:, ::-1] if reverse else letters
        self.marks = _mixed(ended, np.arange(self.length + 1))
        self.nodes = self._nodes(self.marks, reverse)
        # The same letters one place further up, as they stand behind a dropped one.
        raised = _mixed(ended[:, 1:], np.arange(self.length))
        self.raised = np.bitwise_xor.accumulate(raised, axis=1)
        # Of equal letters in a row only one is dropped, the same one in both tries.
        differs = letters[:, 1:] != letters[:, :-1]
        last_of_run = np.column_stack([differs, np.ones(len(letters), bool)])
        self.droppable = last_of_run[:, ::-1] if reverse else last_of_run

    @staticmethod
    def _nodes(marks: np.ndarray, reverse: bool) -> np.ndarray:
        root = np.full((len(marks), 1), 1 + reverse, "u8")
        return np.bitwise_xor.accumulate(np.column_stack([root, marks]), axis=1)

    @property
    def ends(self) -> np.ndarray:
        return self.nodes[:, -1]

    def stops(self, depth: int, end: int) -> list[int]:
        """Depths at which a path is looked up: 2, 4, 8, ... letters apart, before its end."""
        found, step = [], 2
        while depth < end:
            found.append(depth)
            depth, step = depth + step, 2 * step
        return found


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and letters (one row per word) of the words of each length."""
    lengths = np.array([len(word) for word in words])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        letters = "".join(words[i] for i in at).encode("utf-32-le")
        yield at, np.frombuffer(letters, "u4").reshape(len(at), length).astype("u8")


def _number_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with the numbers of their last nodes in both tries."""
    for batch in batches:
        ends = np.zeros((2, batch.num_rows), "u8")
        for at, letters in _by_length(batch.column(0).to_pylist()):
            for reverse in (False, True):
                ends[int(reverse), at] = _Paths(letters, reverse).ends
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, ends.view("i8"))], ["word", "n", "end", "reversed_end"])


def _column(numbers: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(numbers).view("i8"))


def _lists(columns: list[np.ndarray], rows: int) -> pa.ListArray:
    """Each row's numbers in all columns as one list."""
    numbers = np.column_stack(columns).ravel() if columns else np.zeros(0, "u8")
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype="i4") * len(columns)), _column(numbers))


def _at_every_edit(rows_of: Callable[[_Paths, int, np.ndarray], dict[str, pa.Array]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn batches of words into the rows that ``rows_of`` gives for each place of an edit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            for _, letters in _by_length(batch.column(0).to_pylist()):
                forward = _Paths(letters, False)
                for paths in (forward, _Paths(letters, True)):
                    for i in range(paths.first_edit, paths.length):
                        waiting.append(pa.RecordBatch.from_pydict(rows_of(paths, i, forward.ends)))
                        rows += waiting[-1].num_rows
                        if rows > _ROWS:
                            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                            waiting, rows = [], 0
        if waiting:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()

    return run


def _edges(paths: _Paths, i: int, word_end: np.ndarray) -> dict[str, pa.Array]:
    """Two edges at a time: a node, and the marks of the letters on both."""
    return {"node": _column(paths.nodes[:, i]), "mark": _column(paths.marks[:, i]), "next": _column(paths.marks[:, i + 1])}


def _replaced(paths: _Paths, i: int, word_end: np.ndarray) -> dict[str, pa.Array]:
    """States before a letter is replaced; ``stops`` and ``end`` are still those of the word itself."""
    stops = [paths.nodes[:, depth] for depth in paths.stops(i + 4, paths.length + 1)]
    behind = {"stops": _lists(stops, len(word_end)), "end": _column(paths.ends)}
    return {"word_end": _column(word_end)} | _edges(paths, i, word_end) | behind


def _dropped(paths: _Paths, i: int, word_end: np.ndarray) -> dict[str, pa.Array]:
    """States behind a letter that was dropped."""
    at = np.flatnonzero(paths.droppable[:, i])
    raised = paths.raised[at]
    behind = paths.nodes[at, i] ^ raised[:, i - 1]
    stops = [behind ^ raised[:, depth - 1] for depth in paths.stops(i + 2, paths.length)]
    return {"word_end": _column(word_end[at]), "stops": _lists(stops, len(at)), "end": _column(behind ^ raised[:, -1])}


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of different words that one inserted, deleted or replaced letter turns into each other.

    ``words`` has distinct ``word`` of two letters or more and ``n``. Returns
    ``word, n, near, near_n``, each pair in both directions.
    """
    require_checkpoint_dir(words.sparkSession)
    known = words.select("word", "n").mapInArrow(_number_ends, "word string, n long, end long, reversed_end long").checkpoint()
    words_only = known.select("word")
    edges = words_only.mapInArrow(_at_every_edit(_edges), "node long, mark long, next long").distinct()
    before = words_only.mapInArrow(_at_every_edit(_replaced), "word_end long, node long, mark long, next long, stops array<long>, end long")
    dropped = words_only.mapInArrow(_at_every_edit(_dropped), "word_end long, stops array<long>, end long")

    # A node has at most as many edges as there are letters, so no word meets many others here.
    other = edges.withColumnRenamed("mark", "new_mark")
    change = F.col("mark").bitwiseXOR(F.col("new_mark"))
    behind = before.join(other, ["node", "next"]).where("new_mark > mark").select(
        "word_end", F.transform("stops", lambda stop: stop.bitwiseXOR(change)).alias("stops"), F.col("end").bitwiseXOR(change).alias("end")
    )
    frontier = behind.checkpoint().union(dropped)
    nodes = edges.select(F.col("node").bitwiseXOR(F.col("mark")).bitwiseXOR(F.col("next")).alias("stop")).distinct()
    arrived, level = frontier.where(F.size("stops") == 0), 0
    while True:
        ahead = frontier.where(F.size("stops") > level).withColumn("stop", F.get("stops", F.lit(level)))
        frontier, level = ahead.join(nodes, "stop", "left_semi").drop("stop").checkpoint(), level + 1
        if frontier.isEmpty():
            break
        arrived = arrived.union(frontier.where(F.size("stops") == level))

    ends = known.select(F.explode(F.array("end", "reversed_end")).alias("end"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = arrived.join(ends, "end").join(known.select(F.col("end").alias("word_end"), "word", "n"), "word_end")
    pairs = pairs.where(F.levenshtein("word", "near", 1) == 1)
    names = ("word", "n", "near", "near_n")
    both_ways = [F.struct(*(F.col(c).alias(name) for c, name in zip(order, names))) for order in (names, names[2:] + names[:2])]
    return pairs.select(F.inline(F.array(*both_ways)))


def spelling_variants(uses: DataFrame, min_letters: int = 7, min_uses: int = 2, times: int = 10) -> DataFrame:
    """The near words, common form and root of every word.

    ``uses`` has one row per use of a ``word``. Words of at least ``min_letters``
    code points and ``min_uses`` uses count. A word's form is its most frequent near
    word (ties: the first by code points) if that is at least ``times`` as frequent;
    the root is found by going from form to form. Returns ``word, form, root, n,
    n_near, form_n``. Null words do not count, further columns are left out, and an
    empty table gives an empty result.
    """
    if min_letters < 2 or times < 2:
        raise ValueError("words need two letters and forms twice the uses")
    require_checkpoint_dir(uses.sparkSession)
    words = uses.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = words.where(F.col("n") >= min_uses).checkpoint()
    common = F.when(F.col("near_n") >= times * F.col("n"), F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(common).alias("common"))
    found = near.select("word", "n_near", "common.form", (-F.col("common.less")).alias("form_n")).checkpoint()
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Uses grow at least twofold with each form, so 63 steps are the most there can be; each pass doubles them.
    for _ in range(6):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next_root"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next_root", "root").alias("root"), "next_root").checkpoint()
        if roots.where("next_root IS NOT NULL").isEmpty():
            break
        roots = roots.drop("next_root")
    every = words.join(found, "word", "left").join(roots.select("word", "root"), "word", "left")
    return every.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
