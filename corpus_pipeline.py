"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory containing the corpus tables.
All stages except the last preserve the input columns. Empty input produces empty output; see the
operators' docstrings for other edge cases.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcord.llm import queries
from netcord.llm.mixing import mix_sources
from netcord.llm.packing import pack_documents
from netcord.llm.quality import fit_quality_scorer
from netcord.llm.text_duplicates import drop_near_duplicates
from netcord.session import build_session
from netcord.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality, null and blank texts. Duplicate rows are kept or dropped together."""
    return docs.filter(
        fit_quality_scorer(docs).score("text") >= queries.DECISION_THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a scorer trained on the labelled documents in `sf_dir`.

    Null and blank texts are kept.
    """
    # Make the name longer than every input column name to avoid a collision.
    score_col = "score" + "_" * max(map(len, docs.columns))
    scored = queries.train_toxicity_scorer(spark, sf_dir).with_score(docs, score_col)
    return scored.filter(F.col(score_col) < queries.DECISION_THRESHOLD).drop(score_col)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest doc_id per group.

    Rows with a null doc_id or no words are never grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, upsample small ones, and sort the rows into training order.

    A null source is treated as its own source. Sources with no words are excluded.
    """
    metadata = F.struct(docs.drop("text")["*"]).alias("rest")
    mixture = mix_sources(docs.select("doc_id", "text", "source", metadata))
    ordered = mixture.orderBy("position", "doc_id")
    return ordered.select(
        *(c if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into segments of 1024-token sequences, with their ids and checksums.

    Duplicate rows are packed separately. A null or empty text yields only the end token.
    """
    return queries.with_checksums(
        pack_documents(docs, queries.get_tokenizer_path()), "ids"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_similar),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each to the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
