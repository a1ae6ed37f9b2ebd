"""From a raw document collection to packed training sequences.

Stages run in order, each on what the one before it kept, with its result stored in between:
documents without a language go, one document of each group of near duplicates stays, personal
data is replaced, sources are mixed to their target weights, and the texts are packed.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import read_documents
from tallyspark.llm.language import learn_profiles, with_known_language
from tallyspark.llm.mixing import mix_documents
from tallyspark.llm.near_duplicates import without_near_duplicates
from tallyspark.llm.packing import pack_documents, read_vocabulary
from tallyspark.llm.personal_data import learn_from, redacted
from tallyspark.session import checkpoint_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which a language is found."""
    return with_known_language(docs, learn_profiles(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in every text by its kind."""
    clean = docs.withColumn("text", redacted(F.col("text"), learn_from(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all texts into sequences of tokens."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder. Each run stores its stages in a new
    folder under ``spark.checkpoint.dir``."""
    folder = checkpoint_path(spark, "corpus_pipeline", uuid.uuid4().hex)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = posixpath.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
