"""Synthetic text and vector data, and brute-force reference implementations."""

import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [1.0, float("-inf")],
]

_FUNCTION_WORDS = "the of and to in a is that for it".split()


def generate_text(seed, num_words=120, syllables="ta ren mo li sun der ka vo pel ni"):
    """Generate sentences of synthetic words mixed with about one third English function words."""
    rng = random.Random(seed)
    vocabulary = ["".join(parts) for parts in product(syllables.split(), repeat=3)]
    pools = [_FUNCTION_WORDS, vocabulary, vocabulary]
    words = [rng.choice(rng.choice(pools)) for _ in range(num_words)]
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    ]
    return " ".join(sentences)


def with_conflicting_columns(df, names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("clash") for name in names.split()})


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def find_connected_components(ids, adjacency):
    """Return {id: (degree, minimum id in its component)} from a symmetric adjacency matrix."""
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    ids = labels = np.array(ids)
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, ids.max()).min(axis=1)
        )
        if (new_labels == labels).all():
            return dict(
                zip(ids.tolist(), zip(adjacency.sum(axis=1).tolist(), labels.tolist()))
            )
        labels = new_labels


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
