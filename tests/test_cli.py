"""CLI tests, run in the shared test Spark session."""

import pytest

from netcord import Store
from netcord.cli import main
from netcord.schema import COMPETITORS
from tests.support import assert_rows, fetch_time, to_tuples, write_table

pytestmark = pytest.mark.usefixtures("spark")


def test_list_shows_parameters_and_descriptions(capsys):
    assert main(["list"]) == 0
    assert (
        "latest_top_points(k=10)\n    The `k` highest scores" in capsys.readouterr().out
    )


def test_run_converts_parameters_and_saves_result(spark, odd, tmp_path):
    output_path = str(tmp_path / "top")
    assert (
        main(
            [
                "run",
                "latest_top_points",
                "--source",
                odd,
                "--set",
                "k=3",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 3


@pytest.mark.parametrize(
    "arguments, message",
    [
        ("run latest_top_points --source x --set size=3", "no parameter size"),
        ("run latest_top_points --source x --set k=many", "whole number"),
        (
            "stream upsert_venues --landing x --store y --format responses",
            "cannot follow",
        ),
        ("load --feeds x", "--store"),
        ("load --feeds= --store x", "not set"),
    ],
)
def test_invalid_arguments_fail_fast(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert message in capsys.readouterr().err


def test_load_raw_responses_then_query_with_sql(tmp_path, capsys):
    (tmp_path / "complex_feed").mkdir()
    (tmp_path / "complex_feed" / "1.json").write_text(
        '{"items": [{"id": "x1", "name": "Parque"}]}'
    )
    store = str(tmp_path / "store")
    load_args = [
        "load",
        "--feeds",
        str(tmp_path),
        "--store",
        store,
        "--format",
        "responses",
    ]
    assert main(load_args) == 1, "two of the three feeds are missing"
    assert main([*load_args, "--only", "complex_feed"]) == 0

    feed_args = ["--feeds", str(tmp_path), "--format", "responses"]
    assert main(["run", "normalize_complexes", "--source", store, *feed_args]) == 0
    assert "Parque" in capsys.readouterr().out

    statement = "SELECT upper(complex_name) FROM complexes WHERE complex_id = :id"
    assert main(["sql", statement, "--source", store, "--set", "id=x1"]) == 0
    assert "PARQUE" in capsys.readouterr().out


def test_stream_processes_available_files_and_retains_obsolete_versions(
    spark, tmp_path, capsys
):
    landing = tmp_path / "landing"
    store = Store(spark, str(tmp_path / "store"))
    landing.mkdir()
    for n in (1, 2):
        body = f'{{"items": [{{"venues": [{{"id": "v1"}}, {{"id": "v{n}"}}]}}]}}'
        write_table(
            landing / f"{n}.parquet", "complex_feed", [(n, fetch_time(1), body)]
        )
    stream_args = [
        "stream",
        "upsert_venues",
        "--landing",
        str(landing),
        "--store",
        store.root,
    ]
    assert main([*stream_args, "--batch-bytes", "1"]) == 0
    assert_rows(store.read("venues").select("venue_id"), [("v1",), ("v2",)])

    assert main(["obsolete", "--store", store.root]) == 0
    (first_version,) = capsys.readouterr().out.split()
    assert len(to_tuples(spark.read.parquet(first_version))) == 1
