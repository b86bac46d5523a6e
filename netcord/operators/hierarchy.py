"""Traverse parent-child hierarchies of any depth in O(log depth) iterations.

Every function takes `links` with a unique `id` and its `parent`, which may be null, reference a
missing row, or lead into a cycle. Each iteration self-joins the paths found so far (pointer
jumping) and materializes the result to shared storage. A hot parent is only ever a join key, which
adaptive query execution (AQE) splits, or a grouping key, which is aggregated map-side.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcord.operators.joins import prepare_for_skew_join
from netcord.operators.ordered import rows_per_block, with_preceding_max
from netcord.operators.selection import union_all
from netcord.workspace import materialize, materialize_and_measure

# Paths grow by this factor per iteration. An iteration's joins reuse one right-side shuffle.
SPAN_GROWTH_FACTOR = 4


def find_roots(links: DataFrame) -> DataFrame:
    """Return (id, root, depth) for every node whose chain ends at a node with a null parent."""
    finished, _ = _traverse_ancestors(links, until_on_cycles=False)
    return finished.filter("next IS NULL").selectExpr(
        "id", "top AS root", "steps AS depth"
    )


def classify_chains(links: DataFrame) -> DataFrame:
    """Return (id, status, root, depth) for every node; root and depth are null unless 'rooted'.

    The other statuses are 'orphaned' (the chain reaches a missing parent), 'cyclic' (it returns to
    its start) and 'below_cycle' (it leads into a cycle).
    """
    finished, nonterminating = _traverse_ancestors(links, until_on_cycles=True)
    cycle_nodes = nonterminating.selectExpr(
        "top AS id", "'cyclic' AS status"
    ).distinct()
    return finished.selectExpr(
        "id",
        "IF(next IS NULL, 'rooted', 'orphaned') AS status",
        "IF(next IS NULL, top, NULL) AS root",
        "IF(next IS NULL, steps, NULL) AS depth",
    ).unionByName(
        nonterminating.select("id")
        .join(cycle_nodes, "id", "left")
        .fillna({"status": "below_cycle"}),
        allowMissingColumns=True,
    )


def _traverse_ancestors(
    links: DataFrame, until_on_cycles: bool
) -> tuple[DataFrame, DataFrame]:
    """Follow parent links and return the terminating and non-terminating paths.

    A path is (id, top, steps, next, is_open): `top` is the furthest ancestor reached and `next` is
    its parent. With `until_on_cycles`, the `top` values of the non-terminating paths are exactly
    the cycle nodes.
    """
    paths = links.selectExpr(
        "id",
        "id AS top",
        "0 AS steps",
        "parent AS next",
        "parent IS NOT NULL AS is_open",
    )
    finished = paths.filter("NOT is_open")
    active = paths.filter("is_open")
    for exponent in count(1):
        ancestor_paths = finished.unionByName(active).selectExpr(
            *(f"{c} AS above_{c}" for c in paths.columns)
        )
        for _ in range(SPAN_GROWTH_FACTOR - 1):
            active = _extend_walks(active, ancestor_paths)
        paths, metrics = materialize_and_measure(
            active,
            open=F.count_if("is_open"),
            longest_ended=F.expr("coalesce(max(IF(is_open, NULL, steps)), 0)"),
        )
        finished = finished.unionByName(paths.filter("NOT is_open"))
        active = paths.filter("is_open")
        # A terminating chain has a node at every distance from its end, so if one were still
        # active, a path of nearly the full span would have finished in this iteration.
        only_nonterminating_left = (
            metrics["longest_ended"] < SPAN_GROWTH_FACTOR**exponent - 2
        )
        if not metrics["open"]:
            return finished, active
        if only_nonterminating_left and (not until_on_cycles or _all_on_cycles(active)):
            return finished, active


def _extend_walks(paths: DataFrame, ancestor_paths: DataFrame) -> DataFrame:
    # Finished paths use their own id as the join key to avoid null-key skew.
    join_condition = F.expr("IF(is_open, next, id) = above_id AND is_open")
    return paths.join(ancestor_paths, join_condition, "left").selectExpr(
        "id",
        "coalesce(above_top, top) AS top",
        "coalesce(steps + 1 + above_steps, steps) AS steps",
        "IF(above_id IS NULL, next, above_next) AS next",
        "coalesce(above_is_open, false) AS is_open",
    )


def _all_on_cycles(nonterminating: DataFrame) -> bool:
    """Check whether all `top` nodes are on cycles, which holds when no two share a parent."""
    top_count, parent_count = nonterminating.agg(
        F.count_distinct("top"), F.count_distinct("next")
    ).first()
    return top_count == parent_count


def find_ancestor_pairs(links: DataFrame) -> DataFrame:
    """Return the transitive closure as (id, ancestor, distance).

    Self-pairs are excluded, and `distance` is the length of the shortest path.
    """
    direct_pairs = materialize(
        links.filter("parent != id")
        .join(links.selectExpr("id AS parent"), "parent", "semi")
        .selectExpr("id", "parent AS ancestor", "1 AS distance")
    )
    pair_batches, max_distance = [direct_pairs], 1
    while True:
        pairs = union_all(pair_batches)
        ancestor_paths = pairs.toDF("via", "ancestor", "further")
        extensions = []
        frontier = pair_batches[-1].filter(F.col("distance") == max_distance)
        for multiplier in range(2, SPAN_GROWTH_FACTOR + 1):
            extensions.append(
                frontier.toDF("id", "via", "distance")
                .join(ancestor_paths, "via")
                .selectExpr("id", "ancestor", "distance + further AS distance")
            )
            frontier = extensions[-1].filter(
                F.col("distance") == multiplier * max_distance
            )
        max_distance *= SPAN_GROWTH_FACTOR
        # Cycles revisit nodes, so keep only the shortest distance for each pair.
        new_pairs = (
            union_all(extensions)
            .filter("id != ancestor")
            .groupBy("id", "ancestor")
            .agg(F.min("distance").alias("distance"))
            .join(pairs, ["id", "ancestor"], "anti")
        )
        new_pairs, metrics = materialize_and_measure(
            new_pairs, longest=F.max("distance")
        )
        pair_batches.append(new_pairs)
        if metrics["longest"] != max_distance:
            return union_all(pair_batches)


def compute_subtree_totals(links: DataFrame) -> DataFrame:
    """Return (id, descendants, weight, height) for every node. `links` needs a numeric `weight`.

    `weight` is summed over a node's descendants, and `height` is the maximum shortest-path distance
    from a descendant to it. Totals are propagated upwards without enumerating ancestor pairs, whose
    count is quadratic in chain length.
    """
    state = links.selectExpr(
        "id",
        "parent AS jump",
        "1L AS size",
        "CAST(weight AS BIGINT) AS total",
        "0 AS height",
        "struct(id AS id, 0 AS distance) AS least",
    )
    converged = []
    for exponent in count(1):
        span = SPAN_GROWTH_FACTOR**exponent
        at_span_limit = F.col("height") == span - 1
        # A tree taller than the span has a node of height span - 2. A cycle longer than the span
        # has a node whose minimum ancestor id is exactly span - 1 steps away.
        is_unfinished = (F.col("height") == span - 2) | (
            at_span_limit & (F.col("least.distance") == span - 1)
        )
        state, metrics = materialize_and_measure(
            _propagate_totals(state, span // SPAN_GROWTH_FACTOR),
            filling=F.count_if(at_span_limit),
            unfinished=F.count_if(is_unfinished),
        )
        if not metrics["filling"] or not metrics["unfinished"]:
            break
        # Nodes with no ancestor or descendant a full span away can skip later iterations.
        is_active = at_span_limit | F.col("jump").isNotNull()
        converged.append(state.filter(~is_active))
        state = state.filter(is_active)

    totals = union_all([*converged, state.filter(~at_span_limit)]).join(links, "id")
    if metrics["filling"]:
        cycle_totals = _compute_cycle_totals(
            state.filter(at_span_limit).join(links, "id"), trees=totals
        )
        totals = totals.select(cycle_totals.columns).unionByName(cycle_totals)
    return totals.selectExpr(
        "id", "size - 1 AS descendants", "total - weight AS weight", "height"
    )


def _propagate_totals(state: DataFrame, span: int) -> DataFrame:
    """Extend each node's aggregates from `span` steps to `span * SPAN_GROWTH_FACTOR` steps.

    `size`, `total` and `height` cover the node and its descendants fewer than `span` steps away;
    `least` is the minimum id fewer than `span` steps up; `jump` is the ancestor `span` steps up.
    """
    ancestors = state.selectExpr(
        "id AS above_id", "jump AS above_jump", "least AS above_least"
    )
    paths = state.withColumn("receivers", F.array("id"))
    for hop in range(1, SPAN_GROWTH_FACTOR):
        candidate_min = f"struct(above_least.id AS id, above_least.distance + {hop * span} AS distance)"
        join_condition = F.expr("coalesce(jump, id) = above_id AND jump IS NOT NULL")
        paths = paths.join(ancestors, join_condition, "left").selectExpr(
            "id",
            "size",
            "total",
            "height",
            "above_jump AS jump",
            f"IF(above_least.id < least.id, {candidate_min}, least) AS least",
            "IF(above_id IS NULL, receivers, array_append(receivers, above_id)) AS receivers",
        )
    is_self = F.col("hop") == 0
    return (
        paths.selectExpr("*", "posexplode(receivers) AS (hop, receiver)")
        .groupBy(F.col("receiver").alias("id"))
        .agg(
            F.max(F.when(is_self, F.col("jump"))).alias("jump"),
            F.sum("size").alias("size"),
            F.sum("total").alias("total"),
            F.max(F.col("height") + F.col("hop") * span).alias("height"),
            F.max(F.when(is_self, F.col("least"))).alias("least"),
        )
    )


def _compute_cycle_totals(cycle_nodes: DataFrame, trees: DataFrame) -> DataFrame:
    """Compute totals for cycle nodes, where upward propagation would count nodes repeatedly.

    Each cycle node's totals cover the entire cycle and all subtrees attached to it. A node's
    position in the cycle (`place`) is its distance to the cycle's minimum id.
    """
    subtree_totals = trees.groupBy(F.col("parent").alias("id")).agg(
        F.sum("size").alias("size"),
        F.sum("total").alias("total"),
        F.max("height").alias("height"),
    )
    cycle_nodes = (
        cycle_nodes.selectExpr(
            "id", "weight", "least.id AS cycle", "least.distance AS place"
        )
        .join(subtree_totals, "id", "left")
        .selectExpr(
            "id",
            "weight",
            "cycle",
            "place",
            "1 + coalesce(size, 0) AS own_size",
            "weight + coalesce(total, 0) AS own_total",
            "place + coalesce(height + 1, 0) AS deepest",
            f"place DIV {rows_per_block(cycle_nodes.sparkSession)} AS block",
        )
    )
    cycle_stats = cycle_nodes.groupBy("cycle").agg(
        F.count("*").cast("int").alias("length"),
        F.sum("own_size").alias("size"),
        F.sum("own_total").alias("total"),
        F.max("deepest").alias("deepest_of_all"),
    )
    # Paths entering the cycle at a lower position wrap around the minimum id to reach this node.
    height_expr = "greatest(deepest_of_all, deepest_ahead + length) - place AS height"
    return (
        with_preceding_max(
            cycle_nodes, "deepest_ahead", "deepest", order=["place"], within=["cycle"]
        )
        .join(prepare_for_skew_join(cycle_stats), "cycle")
        .selectExpr("id", "weight", "size", "total", height_expr)
    )
