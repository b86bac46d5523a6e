"""Queries that run each corpus operator with production settings on a directory of tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netcord.llm.html_text import extract_main_text
from netcord.llm.id_joins import semi_join_documents
from netcord.llm.language import fit_language_identifier
from netcord.llm.mixing import mix_sources
from netcord.llm.neighbours import find_nearest_neighbours
from netcord.llm.packing import pack_documents
from netcord.llm.quality import fit_quality_scorer
from netcord.llm.text_duplicates import find_similar_documents
from netcord.llm.toxicity import ToxicityScorer, fit_toxicity_scorer
from netcord.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from netcord.llm.vector_duplicates import find_similar_vectors

TOKENIZER_NAME = "byte_bpe_50k.json"
DECISION_THRESHOLD = 0.5
NUM_FOLDS = 5
QUERY_ID_MODULUS = 20
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each segment's position and checksum."""
    return with_checksums(
        pack_documents(read_table(spark, data_dir, "documents"), get_tokenizer_path())
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model fitted on the training folds."""
    docs = read_table(spark, data_dir, "documents")
    prediction = fit_language_identifier(docs.filter(_assign_fold() != 0)).identify(
        "text"
    )
    return docs.select(
        "doc_id",
        _is_held_out(),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a corpus-sized mixture with smoothed source weights, one row per document occurrence."""
    mixture = mix_sources(read_table(spark, data_dir, "documents"))
    return mixture.select(
        "doc_id", "source", "weight", "n_tokens", "epoch", "block", "position"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether to keep it."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", fit_quality_scorer(docs).score("text").alias("score")
    )
    return scored.withColumn("kept", F.col("score") >= DECISION_THRESHOLD)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links and connected components per label at a cosine similarity threshold of 0.98."""
    return find_similar_vectors(read_table(spark, data_dir, "embeddings"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block decision for each page URL and the matching rule, if any."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = (
        train_toxicity_scorer(spark, data_dir)
        .with_score(docs)
        .select("doc_id", _is_held_out(), "score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate class and link count at word 5-gram Jaccard >= 0.8."""
    classes = find_similar_documents(read_table(spark, data_dir, "documents"))
    return classes.select("doc_id", "class_id", "n_links", "kept")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path() -> Path:
    """Return the production tokenizer's path, using the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}")
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def with_checksums(segments: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed segment's boundaries and the CRC-32 of its token ids, then `extra_cols`."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def train_toxicity_scorer(spark: SparkSession, data_dir: str) -> ToxicityScorer:
    """Fit on the labelled documents in the training folds. Conflicting labels resolve to toxic."""
    labels = read_table(spark, data_dir, "labels").filter(
        (_assign_fold() != 0) & F.isnotnull("toxic")
    )
    labels = labels.select("doc_id", F.col("toxic").cast("boolean"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fit_toxicity_scorer(semi_join_documents(docs, labels))


def _assign_fold() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS


def _is_held_out() -> Column:
    """Flag fold 0 as held out. A null doc_id is in neither the training nor the held-out set."""
    return _assign_fold().eqNullSafe(0).alias("held_out")
