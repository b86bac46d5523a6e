"""Tests that store transactions are atomic, isolated, and rewrite only the affected files."""

from functools import partial

import pytest
from pyspark.errors import PySparkException

from netcord import Store, Tables, open_tables
from netcord.operators.selection import latest_per_key
from netcord.schema import CATEGORIES, VENUES
from netcord.sources.store import ConcurrentWriteError, MissingTableError
from netcord.sources.tables import working_copy
from tests.support import assert_rows, get_scanned_files, read_table, to_tuples


@pytest.fixture
def store(spark, tmp_path):
    # The space and the non-ASCII character must round-trip through file URI encoding.
    return Store(spark, str(tmp_path / "my störe"))


def make_range_df(spark, *bounds):
    return spark.range(*bounds, numPartitions=1)


def test_new_table_is_readable_with_declared_schema(store):
    with store.transaction() as transaction:
        transaction.create(VENUES.name, VENUES.schema)
    assert store.snapshot().schema(VENUES.name) == VENUES.schema
    assert store.read(VENUES.name).dtypes == [
        (c.name, c.data_type) for c in VENUES.columns
    ]
    assert store.read(VENUES.name).isEmpty()
    with pytest.raises(MissingTableError, match="No table 'courts'"):
        store.read("courts")


def test_each_commit_increments_version(store):
    for version in range(20):
        assert store.version() == version
        with store.transaction() as transaction:
            transaction.marks["count"] = version
    assert store.snapshot().marks == {"count": 19}


def test_readers_see_only_committed_snapshots(spark, store):
    with store.transaction() as transaction:
        transaction.replace("t", make_range_df(spark, 2))
    old_snapshot_df = store.read("t")
    with store.transaction() as transaction:
        transaction.replace("t", make_range_df(spark, 5, 7))
        transaction.append("t", make_range_df(spark, 7, 8))
        assert transaction.read("t").count() == 3
        assert_rows(store.read("t"), [(0,), (1,)])
    assert_rows(store.read("t"), [(5,), (6,), (7,)])
    assert_rows(old_snapshot_df, [(0,), (1,)])


def test_failed_write_rolls_back_all_tables(spark, store):
    with store.transaction() as transaction:
        transaction.replace("t", make_range_df(spark, 1))
    failing_df = spark.range(8).selectExpr(
        "IF(id = 7, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(
        PySparkException, match="disk full"
    ), store.transaction() as transaction:
        transaction.replace("other", make_range_df(spark, 3))
        transaction.replace("t", failing_df)
    assert list(store.snapshot().tables) == ["t"]
    assert to_tuples(store.read("t")) == [(0,)]


def test_concurrent_writes_conflict_only_on_same_table(spark, store):
    first_txn, independent_txn, conflicting_txn = (
        store.transaction() for _ in range(3)
    )
    for transaction, name in (
        (first_txn, "a"),
        (independent_txn, "b"),
        (conflicting_txn, "a"),
    ):
        transaction.append(name, make_range_df(spark, 1))
    first_txn.commit()
    independent_txn.commit()
    with pytest.raises(ConcurrentWriteError):
        conflicting_txn.commit()
    assert [store.read(name).count() for name in "ab"] == [1, 1]


@pytest.mark.parametrize("files", [3, 40])
def test_merge_rewrites_only_files_with_changed_keys(spark, store, files):
    with store.transaction() as transaction:
        transaction.replace(
            "t", spark.range(0, 10 * files, 1, files).selectExpr("id", "5 AS turn")
        )
    original_files = get_scanned_files(store.read("t"))
    changes = spark.sql(
        "SELECT * FROM VALUES (3L, 6), (3L, 7), (25L, 4), (999L, 1) AS (id, turn)"
    )
    deduplicate = partial(latest_per_key, key=["id"], order=["turn"])
    for batch in (changes, changes.filter("id > 5000")):
        with store.transaction() as transaction:
            transaction.merge("t", batch, ["id"], deduplicate)
    assert_rows(
        store.read("t"), (dict.fromkeys(range(10 * files), 5) | {3: 7, 999: 1}).items()
    )
    assert len(original_files - get_scanned_files(store.read("t"))) == 2
    assert (
        store.files.read_text(store.manifest_path(store.version())).count("part-") == 2
    )
    assert store.snapshot().obsolete_folders() == []


def test_compaction_preserves_rows_and_added_columns(spark, store):
    with store.transaction() as transaction:
        transaction.append("t", make_range_df(spark, 1))
        transaction.append("t", make_range_df(spark, 1, 2))
        transaction.append(
            "t", make_range_df(spark, 2, 3).selectExpr("id", "'new' AS note")
        )
        retained_path, *replaced_paths = transaction.paths("t")
        transaction.compact("t", last=2)
    assert_rows(store.read("t"), [(0, None), (1, None), (2, "new")])
    assert store.snapshot().paths("t")[:-1] == [retained_path]
    assert store.snapshot().obsolete_folders() == sorted(replaced_paths)


def test_store_is_relocatable(spark, tmp_path):
    with Store(spark, str(tmp_path / "old")).transaction() as transaction:
        transaction.replace("t", make_range_df(spark, 1))
    (tmp_path / "old").rename(tmp_path / "new")
    assert to_tuples(Store(spark, str(tmp_path / "new")).read("t")) == [(0,)]


def test_working_copy_owns_its_files_and_is_created_once(spark, odd, tmp_path):
    source = open_tables(spark, odd)
    tables = source.replacing(
        categories=source["categories"].filter("category_id = 'k3'")
    )
    store = working_copy(tables, [VENUES, CATEGORIES], Store(spark, str(tmp_path)))
    assert_rows(store.read("venues"), read_table(odd, "venues"))
    assert all(
        str(tmp_path) in path for path in get_scanned_files(store.read("venues"))
    )

    working_copy(Tables.of(categories=source["categories"]), [CATEGORIES], store)
    assert to_tuples(store.read("categories")) == [("k3", "")]


def test_working_copy_of_partitioned_export_supports_append(
    spark, odd, store, tmp_path
):
    venues = open_tables(spark, odd)["venues"].filter("country_code != ''")
    venues.write.partitionBy("country_code").parquet(str(tmp_path / "venues.parquet"))
    partitioned = open_tables(spark, str(tmp_path))
    assert partitioned["venues"].columns == VENUES.column_names
    with working_copy(partitioned, [VENUES], store).transaction() as transaction:
        transaction.append("venues", venues)
    assert_rows(store.read("venues"), to_tuples(venues) * 2)
