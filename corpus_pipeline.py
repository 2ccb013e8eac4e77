"""From raw documents to token ids: language, near-duplicates, secrets, source mix, tokens.

Each stage takes the session, the documents that the stage before it kept, and the folder of tables.
All but the last return documents again. :func:`run` writes every stage's result and reads it back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.bpe import encode
from cohortlab.llm.language import fit_languages, predict_languages
from cohortlab.llm.mixing import mix_sources
from cohortlab.llm.near_duplicates import near_duplicate_classes
from cohortlab.llm.queries import RANK_FILE, SOURCE_WEIGHTS
from cohortlab.llm.secrets import mask_secrets
from cohortlab.sources.tables import read_table
from cohortlab.storage import write_side_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are like no language among the labelled ones, empty texts too; fills in missing labels."""
    docs = docs.select(*COLUMNS)
    found = predict_languages(docs, fit_languages(docs), COLUMNS)
    return found.filter(~F.col("foreign")).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number each, ``_row``, so missing or repeated ids do no harm.

    The numbers are stored with them: worked out anew, they would depend on how rows are dealt to tasks.
    """
    rows = docs.select(*COLUMNS).withColumn("_row", F.monotonically_increasing_id())
    return spark.read.parquet(write_side_table(spark, rows, "numbered-documents"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of every class of near-duplicates."""
    rows = numbered(spark, docs)
    classes = near_duplicate_classes(rows, "_row")
    return rows.join(classes.filter("doc_id = class_id").select(F.col("doc_id").alias("_row")), "_row", "left_semi").select(*COLUMNS)


def mask_found_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets by a sign; every document stays."""
    return mask_secrets(docs.select(*COLUMNS)).withColumn("n_chars", F.length("text").cast("long"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each document as often as its source's share of the mix asks for: up to three times, or not at all."""
    rows = numbered(spark, docs)
    copies = mix_sources(rows, SOURCE_WEIGHTS, most=3, row="_row").filter("copies > 0").select(F.col("row").alias("_row"), "copies")
    return rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("secrets", mask_found_secrets),
    ("mix", mix_by_source),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = spark.read.parquet(write_side_table(spark, stage(spark, docs, sf_dir), name))
    return docs
