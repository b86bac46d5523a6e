"""Tests that each pipeline stage's output propagates to the packed sequences."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from netcord.llm import queries
from netcord.workspace import materialize
from tests.llm.support import with_conflicting_columns
from tests.support import read_table


def run_stages(spark, docs_df, data_dir):
    """Run the pipeline and return a Counter of output doc_ids for each stage."""
    id_counts, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        per_doc_df = docs_df.filter("start = 0") if name == "packing" else docs_df
        id_counts[name] = Counter(
            row.doc_id for row in per_doc_df.select("doc_id").collect()
        )
    return id_counts


def test_injected_rows_are_filtered_at_expected_stages(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_table(sample, "documents")}
    labels = read_table(sample, "labels")
    clean_ids = [row["doc_id"] for row in labels if row["quality"] and not row["toxic"]]
    first_text, second_text = sorted((texts[n] for n in clean_ids), key=len)[-40:-38]
    # The corrupted and toxic texts are synthetic test data.
    injected = {
        -1: None,
        -2: "",
        -3: " ".join(f"{word}###" for word in first_text.split()),
        -4: second_text.replace(". ", ". Stupid idiot, ").replace(", ", ", moron "),
        10_001: first_text,
        10_002: f"{first_text} and more",
        10_003: " ".join(texts[n] for n in clean_ids[:100]),
        None: second_text,
    }
    docs_df = queries.read_table(spark, sample, "documents")
    rows = [(doc_id, text, None, None, None) for doc_id, text in injected.items()]
    docs_df = docs_df.union(spark.createDataFrame(rows + rows[-2:-1], docs_df.schema))
    docs_df = docs_df.withColumn("source", F.expr("IF(doc_id % 2 = 0, 'hot', source)"))
    id_counts = run_stages(
        spark,
        with_conflicting_columns(docs_df, "score position rest ids kept epoch"),
        sample,
    )

    assert id_counts["quality"].keys() & injected.keys() == injected.keys() - {
        -1,
        -2,
        -3,
    }
    assert id_counts["toxicity"].keys() & injected.keys() == {
        10_001,
        10_002,
        10_003,
        None,
    }
    assert len(id_counts["toxicity"].keys() & set(clean_ids)) >= 0.99 * len(clean_ids)
    assert id_counts["near_duplicates"].keys() & injected.keys() == {10_003, None}
    assert set(id_counts["near_duplicates"].values()) == {1}
    assert id_counts["mixing"].keys() < id_counts["near_duplicates"].keys()
    assert max(id_counts["mixing"].values()) == 2
    assert id_counts["packing"] == id_counts["mixing"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_null_rows(spark, sample, name, stage):
    docs_df = queries.read_table(spark, sample, "documents")
    assert stage(spark, docs_df.limit(0), sample).count() == 0
    nulls_df = spark.createDataFrame(
        [(None,) * 5, (1, "", None, None, 0)], docs_df.schema
    )
    assert stage(spark, nulls_df, sample).count() == (
        0 if name in ("quality", "mixing") else 2
    )
