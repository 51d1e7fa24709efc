"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before
it kept, and the folder of tables for its labels. All but the last return
documents with the same columns.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strewnfield.llm.mixing import mixed_documents
from strewnfield.llm.packing import pack_sequences, token_pieces
from strewnfield.llm.quality import accepted_documents, train_quality
from strewnfield.llm.queries import TOKENIZER
from strewnfield.llm.secret_scan import train_forest, without_secrets
from strewnfield.llm.simhash import one_of_each_group
from strewnfield.session import require_checkpoint_dir


#: Shares of the tokens after ``drop_poor_text``; what is left of poor text has no target.
MIX = {"clean": 0.99, "toxic": 0.01}


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking accepts."""
    return accepted_documents(docs, train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most 3 bits."""
    return one_of_each_group(docs, shingle_words=3, max_bits=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    masked = without_secrets(docs, train_forest(docs, F.col("source")), "source")
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target mix wants them; toxic ones hardly ever."""
    # A document that the mix wants at two thirds or more is kept rather than left to chance.
    mixed = mixed_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), MIX, whole=0.34)
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixed.select(*docs.columns, times.alias("_time")).drop("_time")


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all pieces, with their places in sequences of 1024 tokens."""
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), end_id=2, sequence_length=1024)
    return pack_sequences(pieces, sequence_length=1024)


STAGES = [
    ("quality", drop_poor_text),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mix", mix_domains),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared checkpoint folder."""
    folder = f"{require_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
