"""Tests hierarchy and duplicate grouping jobs against brute-force graph traversal in Python."""

import random
import unicodedata
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from netcord.operators.components import connected_components
from netcord.operators.ordered import ROWS_PER_BLOCK_SETTING
from netcord.plans import hierarchy
from netcord.plans.duplicates import duplicate_competitor_groups
from tests.support import ConcurrentJobRunner, assert_rows, to_records, write_export

HIERARCHY_JOBS = [
    hierarchy.competition_roots,
    hierarchy.competition_ancestors,
    hierarchy.competition_subtree_totals,
    hierarchy.inherit_competition_category,
]


def make_chain(prefix, length, top):
    """Return a child-to-parent mapping for a chain of `length` competitions under `top`."""
    return {f"{prefix}{n}": f"{prefix}{n - 1}" if n else top for n in range(length)}


def cycle(prefix, length):
    return make_chain(prefix, length, top=f"{prefix}{length - 1}")


def tangle():
    rng = random.Random(3)
    parents = (
        cycle("ring", 37)
        | cycle("loop", 1)
        | make_chain("line", 5, None)
        | make_chain("lost", 5, "")
    )
    for n in range(300):
        parents[f"n{rng.random()}"] = rng.choice(
            list(parents)[-12:] if n % 9 else list(parents)
        )
    return parents


# Lengths cover both sides of the iteration boundaries, which fall at powers of four.
GRAPH_SHAPES = {
    "tangle": tangle(),
    "chains": make_chain("a", 16, None)
    | make_chain("b", 17, None)
    | make_chain("c", 18, "gone"),
    "orphan_beside_a_cycle": make_chain("a", 16, "gone") | cycle("b", 2),
    "cycles": cycle("a", 3)
    | cycle("b", 4)
    | cycle("c", 15)
    | cycle("d", 16)
    | cycle("e", 17),
    "long_tail": cycle("a", 2) | make_chain("tail", 65, "a1"),
}


@pytest.fixture(scope="module", params=GRAPH_SHAPES)
def tree(request, spark, tmp_path_factory):
    """Return the job results, parent mapping and each node's ancestor path (itself first)."""
    parents = GRAPH_SHAPES[request.param]
    rows = [
        (
            key,
            key.upper(),
            parent,
            "Doubles" if is_doubles(key) else "",
            "",
            get_category(key),
        )
        for key, parent in parents.items()
    ]
    paths = {key: [key] for key in parents}
    for path in paths.values():
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
    folder = tmp_path_factory.mktemp("tree")
    source = write_export(folder, {"competitions": rows, "categories": [("k", "Tour")]})
    # Use a small block size so that even these short cycles span multiple blocks.
    session = spark.newSession()
    session.conf.set(ROWS_PER_BLOCK_SETTING, 5)
    return ConcurrentJobRunner(session, HIERARCHY_JOBS, source, folder), parents, paths


def is_doubles(key):
    return key[-1] in "0357"


def get_category(key):
    return "k" if key in ("a0", "ring20", "d9", "line3") else "unknown"


def test_roots(tree):
    runs, parents, paths = tree
    expected = []
    for key, path in paths.items():
        next_parent = parents[path[-1]]
        if next_parent is None:
            expected.append((key, "rooted", path[-1], len(path) - 1))
        else:
            status = (
                "cyclic"
                if next_parent == key
                else "below_cycle" if next_parent in path else "orphaned"
            )
            expected.append((key, status, None, None))
    assert_rows(runs[hierarchy.competition_roots], expected)


def test_ancestors(tree):
    runs, _, paths = tree
    expected = [
        (key, ancestor, n)
        for key, path in paths.items()
        for n, ancestor in enumerate(path)
        if n
    ]
    assert_rows(runs[hierarchy.competition_ancestors], expected)


def test_subtree_totals(tree):
    runs, _, paths = tree
    descendant_depths = defaultdict(dict)
    for key, path in paths.items():
        for depth, ancestor in enumerate(path[1:], start=1):
            descendant_depths[ancestor][key] = depth
    expected = []
    for key, descendants in descendant_depths.items():
        depth = list(descendants.values())
        doubles_count = sum(map(is_doubles, descendants))
        expected.append(
            (key, key.upper(), depth.count(1), len(depth), doubles_count, max(depth))
        )
    assert_rows(runs[hierarchy.competition_subtree_totals], expected)


def test_inherited_categories(tree):
    runs, _, paths = tree
    expected = []
    for key, path in paths.items():
        matches = (
            ("k", "Tour", node, n)
            for n, node in enumerate(path)
            if get_category(node) == "k"
        )
        expected.append((key, *next(matches, [None] * 4)))
    assert_rows(runs[hierarchy.inherit_competition_category], expected)


def test_deep_chain_does_not_require_transitive_closure(spark, export):
    depth = 50_000
    rows = [
        (key, "", parent, "", "", None)
        for key, parent in make_chain("c", depth + 1, None).items()
    ]
    source = export(competitions=rows)
    roots_df = hierarchy.competition_roots(spark, source)
    assert_rows(roots_df, [(f"c{n}", "rooted", "c0", n) for n in range(depth + 1)])
    totals_df = hierarchy.competition_subtree_totals(spark, source)
    assert_rows(
        totals_df, [(f"c{n}", "", 1, depth - n, 0, depth - n) for n in range(depth)]
    )


def test_connected_components_of_shuffled_path_and_star(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*edges))), names=["left", "right"])
    )
    expected = [(node, 0) for node in path] + [
        (node, 500) for node in [*range(500, 600), 999]
    ]
    assert_rows(connected_components(edges_df), expected)


def folded(name):
    decomposed = unicodedata.normalize("NFD", name.lower())
    return "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))


def edit_distance(left, right):
    if not left or not right:
        return len(left) + len(right)
    substitution = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


def test_duplicate_groups_match_pairwise_comparison(spark, export):
    rng = random.Random(5)
    letters = ["a", "Á", "é", "E", "b", "c", "d", "й", " ", "\U00020f71", "\U00020f72"]
    competitors = [
        (
            f"p{n}",
            "".join(rng.choices(letters, k=rng.randint(0, 4))),
            "",
            rng.choice("ABCa"),
            "",
        )
        for n in range(200)
    ]
    groups = {competitor[0]: {competitor[0]} for competitor in competitors}
    for left, right in combinations(competitors, 2):
        names = folded(left[1]), folded(right[1])
        if left[3] == right[3] and all(names) and edit_distance(*names) <= 1:
            merged = groups[left[0]] | groups[right[0]]
            groups.update(dict.fromkeys(merged, merged))
    expected = [
        (key, name, min(groups[key]), len(groups[key])) for key, name, *_ in competitors
    ]
    result_df = duplicate_competitor_groups(spark, export(competitors=competitors))
    assert_rows(result_df, [row for row in expected if row[-1] > 1])


def test_highly_skewed_name_forms_single_group(spark, export):
    names = ["TBD" if n % 2 else f"TB{chr(0x4E00 + n)}" for n in range(20_000)]
    competitors = [(f"p{n:05}", name, "", "UNK", "") for n, name in enumerate(names)]
    actual = to_records(
        duplicate_competitor_groups(spark, export(competitors=competitors))
    )
    assert len(actual) == len(competitors)
    assert {(row["group_id"], row["group_size"]) for row in actual} == {
        ("p00000", len(competitors))
    }
