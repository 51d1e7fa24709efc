"""One callable of ``(spark, table_dir)`` per operator, over a folder of Parquet tables.

Each reads its whole table and returns one row per document, piece or finding,
with checksums in place of bulky results.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strewnfield.llm.collocations import collocations
from strewnfield.llm.license_scan import find_licenses, train_licenses
from strewnfield.llm.mixing import DOMAINS, mixed_documents
from strewnfield.llm.packing import pack_sequences, token_pieces
from strewnfield.llm.quality import ACCEPT, train_quality
from strewnfield.llm.search import build_index, top_matches
from strewnfield.llm.sharding import shard_rows
from strewnfield.llm.simhash import near_duplicates
from strewnfield.llm.syncmers import compare_with_edits
from strewnfield.llm.token_counts import count_tokens
from strewnfield.llm.token_files import read_token_files, write_token_files
from strewnfield.session import require_checkpoint_dir

TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/{name}.parquet")


def _tokenizer_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_documents(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None, sequence_length: int = 1024) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens.

    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    """
    pieces = token_pieces(_table(spark, table_dir, "documents"), _tokenizer_path(tokenizer_dir), 2, sequence_length)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_sequences(digests, sequence_length)


def token_file_documents(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None, folder: str | None = None) -> DataFrame:
    """Write every document's token ids to seekable files and read them back.

    ``doc_id, start, n_tokens, ids_crc32``. The files stay in ``folder``, by
    default a new one in the shared checkpoint folder.
    """
    folder = folder or f"{require_checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    files = write_token_files(_table(spark, table_dir, "documents"), _tokenizer_path(tokenizer_dir), 0, folder)
    n_tokens = F.floor(F.octet_length("ids") / 4)
    return read_token_files(files).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, table_dir, "documents"), shingle_words=3, max_bits=3)


def document_fingerprints(spark: SparkSession, table_dir: str) -> DataFrame:
    """Syncmer fingerprint of every document, and its likeness to an edited and to the next text."""
    return compare_with_edits(_table(spark, table_dir, "documents"))


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels.

    ``doc_id, held_out, score, predicted``; ids of the remaining fifth are held out.
    """
    documents = _table(spark, table_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = train_quality(documents, _table(spark, table_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def sharded_documents(spark: SparkSession, table_dir: str, shards: int = 40) -> DataFrame:
    """Deal all documents into shards of near equal bytes; equal texts stay together.

    ``doc_id, size, text_crc32, law, shard, slot, grown_shard``; a size is the
    text's bytes and 16 for the rest of the record.
    """
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, table_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
    )
    dealt = shard_rows(rows, F.col("text_hash"), F.col("size"), shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


#: Shares of the tokens of a training mix.
MIX = {"clean": 0.98, "low quality": 0.01, "toxic": 0.01}


def document_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """How often to use each document so that clean, poor and toxic text have their target shares.

    ``doc_id, tokens, clean, low_quality, toxic, rate, copies``.
    """
    mixed = mixed_documents(_table(spark, table_dir, "documents"), _table(spark, table_dir, "labels"), MIX)
    shares = (F.col("domains")[i].alias(domain.replace(" ", "_")) for i, domain in enumerate(DOMAINS))
    return mixed.select("doc_id", "tokens", *shares, "rate", "copies")


def license_paragraphs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Paragraphs of all documents that speak of licensing, with their licence family."""
    documents = _table(spark, table_dir, "documents")
    return find_licenses(documents, train_licenses(documents))


def similar_documents(spark: SparkSession, table_dir: str, k: int = 5) -> DataFrame:
    """The best matches of every hundredth document (ids divisible by 100) among all documents.

    ``query_id, rank, doc_id, score``; a document usually finds itself first.
    """
    documents = _table(spark, table_dir, "documents")
    queries = documents.where("doc_id % 100 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return top_matches(build_index(documents), queries, k)


def document_token_counts(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None, max_tokens: int = 1024) -> DataFrame:
    """How many bytes and tokens each document has, and whether it exceeds a sequence."""
    return count_tokens(_table(spark, table_dir, "documents"), _tokenizer_path(tokenizer_dir), max_tokens)


def phrase_collocations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most.

    ``lang, rank, phrase, a, l, r, n, score``.
    """
    return collocations(_table(spark, table_dir, "documents"), min_uses=100, top=2000)
