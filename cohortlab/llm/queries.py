"""Jobs that apply the operators to whole tables: each takes a session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.bpe import encode
from cohortlab.llm.hard_negatives import hard_negatives
from cohortlab.llm.hashing_index import nearest
from cohortlab.llm.language import fit_languages, predict_languages
from cohortlab.llm.mixing import mix_sources
from cohortlab.llm.near_duplicates import near_duplicate_classes
from cohortlab.llm.quality import LINE, fit_quality, rank_quality
from cohortlab.llm.secrets import find_secrets
from cohortlab.llm.sharding import shard_documents
from cohortlab.llm.topk import top_k
from cohortlab.llm.toxicity import fit_toxicity, score_toxicity
from cohortlab.llm.whitening import whiten
from cohortlab.sources.tables import read_table

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_VECTORS = "vec_id % 20 = 0"
NEIGHBOURS = 20
RANK_FILE = "byte_bpe_50k.tiktoken"


def id_remainder(doc_id: str, divisor: int) -> Column:
    """Remainder of the id's CRC-32, which parts documents into folds that never change; null without an id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, through binary codes."""
    return nearest(read_table(spark, sf_dir, "embeddings"), QUERY_VECTORS, NEIGHBOURS)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: how many of each known format, a digest of those, and all spans."""
    found = find_secrets(read_table(spark, sf_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")

    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), count("entropy"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words each document gives to a mix with set weights per source."""
    mix = mix_sources(read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS, most=3)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard by its id, and the shard it would have if there were one more."""
    placed = shard_documents(read_table(spark, sf_dir, "documents"), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    fold = id_remainder("doc_id", 5)
    found = predict_languages(docs, fit_languages(docs.filter(fold != 0)))
    return found.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    fold = id_remainder("doc_id", 4)
    labels = read_table(spark, sf_dir, "labels").filter((fold != 2) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    poor = labels.agg(F.avg(1 - F.col("quality")).alias("share")).first()["share"]
    found = rank_quality(docs, fit_quality(docs.select("doc_id", "text").join(labels, "doc_id")), poor or 0.0)
    return found.select(
        "doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= LINE).cast("int").alias("predicted")
    )


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicate_classes(read_table(spark, sf_dir, "documents"))


def top_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth vector, exactly."""
    return top_k(read_table(spark, sf_dir, "embeddings"), QUERY_VECTORS, NEIGHBOURS)


def document_tokens(spark: SparkSession, sf_dir: str, rank_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of what they decode to."""
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    tokens = encode(read_table(spark, sf_dir, "documents"), path, decoded=True)
    return tokens.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    fold = id_remainder("doc_id", 5)
    labels = read_table(spark, sf_dir, "labels").filter((fold != 0) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    found = score_toxicity(docs, fit_toxicity(docs, labels))
    return found.select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "windows"
    )


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's first four whitened components."""
    return whiten(read_table(spark, sf_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def mined_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh row counts under the next label, as a mislabelled one would."""
    table = read_table(spark, sf_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(table.withColumn("label", label), "vec_id % 100 = 0")
