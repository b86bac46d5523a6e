"""Test that bitmask joins match regular joins and avoid a shuffle when masks can be broadcast."""

from collections import Counter

import pytest

from netcord.llm.id_joins import semi_join_documents, anti_join_documents
from netcord.operators import joins
from tests.llm.support import get_physical_plan, with_conflicting_columns

IDS = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 63, 64, 2**32, 2**63 - 1, None]
LABELS = [
    (-(2**63), True),
    (-1, False),
    (32, None),
    (63, False),
    (63, True),
    (2**63 - 1, True),
]
LABEL_SCHEMA = "doc_id long, toxic boolean"


@pytest.mark.parametrize("bound", [0, 100])
def test_handles_boundary_duplicate_and_null_ids(
    spark, documents, monkeypatch, settings, bound
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", bound)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = with_conflicting_columns(
        documents((doc_id, "text") for doc_id in IDS), "stretch members"
    )
    labels = spark.createDataFrame([*LABELS, (None, True), (7, True)], LABEL_SCHEMA)
    toxic_by_id = {doc_id: bool(flag) for doc_id, flag in LABELS}

    matched_df = semi_join_documents(docs, labels)
    unmatched_df = anti_join_documents(docs, labels)
    assert (matched_df.columns, unmatched_df.columns) == (
        [*docs.columns, "toxic"],
        docs.columns,
    )
    matched_counts = Counter(
        (row.doc_id, row.toxic, row.members) for row in matched_df.collect()
    )
    assert matched_counts == Counter(
        (doc_id, toxic_by_id[doc_id], "clash")
        for doc_id in IDS
        if doc_id in toxic_by_id
    )
    unmatched_counts = Counter(row.doc_id for row in unmatched_df.collect())
    assert unmatched_counts == Counter(
        doc_id for doc_id in IDS if doc_id not in toxic_by_id
    )
    assert ("BroadcastHashJoin" in get_physical_plan(matched_df)) == (bound > 0)


def test_empty_tables(spark, documents):
    docs = documents([(1, None)])
    labels = spark.createDataFrame(LABELS, LABEL_SCHEMA)
    assert semi_join_documents(docs, labels.limit(0)).collect() == []
    assert anti_join_documents(docs, labels.limit(0)).collect() == docs.collect()
    assert semi_join_documents(docs.limit(0), labels).collect() == []


def test_avoids_shuffle_when_id_count_exceeds_broadcast_limit(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    num_ids = 10 * joins.MAX_BROADCAST_KEYS
    docs = spark.range(2 * num_ids).selectExpr("id AS doc_id", "'text' AS text")
    matched_df = semi_join_documents(
        docs, spark.range(0, 2 * num_ids, 2).toDF("doc_id")
    )
    assert "hashpartitioning" not in get_physical_plan(matched_df)
    assert matched_df.count() == num_ids
