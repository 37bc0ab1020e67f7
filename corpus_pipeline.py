"""Turn raw documents into token sequences for training, one stage after the other.

Each stage reads what the one before it kept and returns the columns of
``documents``; the last adds the piece numbers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import find_passages
from tillroll.llm.importance import importance_sample
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.personal_data import mask_personal_data
from tillroll.llm.piece_encoding import encode_pieces
from tillroll.llm.tables import table
from tillroll.session import shared_dir


def _recounted(docs: DataFrame) -> DataFrame:
    """With ``n_chars`` brought up to date after texts have changed."""
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.coalesce(F.char_length("text"), "n_chars").cast(kind))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents unlike those labelled good."""
    return importance_sample(docs, table(spark, sf_dir, "labels")).keep(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all but one document of every group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that also stand in benchmark items out of the texts."""
    return _recounted(find_passages(docs, table(spark, sf_dir, "benchmark"), cut=True))


def mask_private_details(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    return _recounted(mask_personal_data(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece numbers of every text as ``piece_ids``."""
    return encode_pieces(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("personal_data", mask_private_details),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``, each stored in the shared checkpoint folder."""
    docs, place = table(spark, sf_dir, "documents"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
