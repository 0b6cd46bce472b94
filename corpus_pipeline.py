"""Prepare the ``documents`` table for training, stage by stage.

Documents in no recognised language go, one of each group of near
duplicates stays, personal data are replaced, sources are mixed to their
target weights, and the result is packed into token sequences.  Each stage
reads what the one before it wrote.
"""

from pyspark.sql import DataFrame, SparkSession

from scanboard.llm import language, mixing, near_duplicates, packing, privacy
from scanboard.llm.storage import stored


def keep_recognised_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language.recognised(docs, language.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    # 14 bands: a pair at the lower similarity is missed with a probability below 0.0001.
    return near_duplicates.without_near_duplicates(docs, percent=80, bands=14)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return privacy.sanitise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, packing.read_tokenizer())


STAGES = [
    ("language", keep_recognised_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
