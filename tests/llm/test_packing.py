import random
from array import array
from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strewnfield.llm.packing import pack_sequences, plan_bins, token_pieces


def one_by_one(lengths, capacity):
    """Best-fit decreasing, a piece at a time: what is left in each bin."""
    left = []
    for length in sorted(lengths, reverse=True):
        fitting = [(room, i) for i, room in enumerate(left) if room >= length]
        if fitting:
            left[min(fitting)[1]] -= length
        else:
            left.append(capacity - length)
    return sorted(left)


def test_planned_bins_are_those_of_best_fit_decreasing():
    draw = random.Random(1)
    for _ in range(200):
        capacity = draw.randint(1, 40)
        lengths = [draw.randint(1, capacity) for _ in range(draw.randint(0, 80))]
        filled = Counter()
        for run in plan_bins(Counter(lengths), capacity):
            for i in range(run.end_rank - run.first_rank):
                filled[run.first_bin + i // run.per_bin] += run.run_length
        assert sorted(capacity - tokens for tokens in filled.values()) == one_by_one(lengths, capacity)


def test_sequences_have_no_gaps_and_hold_every_token(odd_documents, odd_rows, tokenizer_path):
    packed = pack_sequences(token_pieces(odd_documents, tokenizer_path, 2, 64), 64).collect()
    encode = Tokenizer.from_file(tokenizer_path).encode
    wanted = Counter((i, tuple([*encode(text or "").ids, 2])) for i, text, *_ in odd_rows if i != 4)
    by_document = {}
    for row in sorted(packed, key=lambda row: row.start):
        assert row.length <= 64 and (row.piece == 0 or row.length == 64)
        by_document[row.doc_id] = by_document.get(row.doc_id, ()) + tuple(array("I", row.ids))
    assert Counter((i, ids) for i, ids in by_document.items() if i != 4) == wanted
    ends = Counter()
    for row in sorted(packed, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 64


def test_an_empty_table_gives_no_sequences(no_documents, tokenizer_path):
    assert pack_sequences(token_pieces(no_documents, tokenizer_path, 2, 64), 64).count() == 0


def test_long_and_short_pieces_stay_mixed(spark):
    pieces = spark.range(2000).selectExpr("id", "1 + id * 7919 % 64 AS length")
    lengths = {}
    for row in pack_sequences(pieces, 64).withColumn("part", F.spark_partition_id()).collect():
        lengths.setdefault(row.part, []).append(row.length)
    assert sum(map(len, lengths.values())) == 2000
    for found in lengths.values():
        falls = sum(later < earlier for earlier, later in zip(found, found[1:]))
        assert falls > len(found) // 4
