"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame. It is written as
Parquet and read again as the next stage's ``docs``, so a stage that fails can start from what
the one before has kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kyujin.llm.mixture import mix_sources
from kyujin.llm.packing import pack_documents
from kyujin.llm.queries import MIX_WEIGHTS, WORD_TOKENIZER, mix_levels, toxicity_model
from kyujin.llm.secrets import mask_secrets
from kyujin.llm.simhash import drop_near_duplicates
from kyujin.llm.tokens import ship_tokenizer, token_count
from kyujin.session import work_path


#: What a training sequence may hold. Half the attention cost of one full-length document keeps the
#: steps of training about equally long; few documents keep their bounds in a short table.
SEQUENCE = {"tokens": 4096, "documents": 32, "cost": 4096 * 4096 // 2, "weights": (1.0, 0.05, 0.2)}


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model scores under one half."""
    model = toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(model.score(F.col("text")) < 0.5)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints differ by at most two bits."""
    return drop_near_duplicates(docs)


def mask_live_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials that look live masked in their texts."""
    masked = mask_secrets(docs, F.col("source"), F.concat_ws("/", "source", "lang"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, those of scarce sources up to four times to reach the target weights."""
    # Workers still hold memory from the stages before, so this one keeps fewer counts at hand.
    tokens = token_count(F.col("text"), ship_tokenizer(spark, WORD_TOKENIZER), kept_chunks=200_000)
    return mix_sources(docs, tokens, mix_levels(), MIX_WEIGHTS, share=None).select("row.*")


def pack_for_training(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, packed into sequences within the limits of ``SEQUENCE``."""
    return pack_documents(docs, ship_tokenizer(spark, WORD_TOKENIZER), 1, **SEQUENCE, with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_live_secrets),
    ("mixture", mix_to_targets),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each result stays in a folder of this run."""
    docs, path = spark.read.parquet(f"{folder}/documents.parquet"), work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
