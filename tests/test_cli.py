"""End-to-end CLI tests, from initial load to search."""

import json

import pytest

from reeldex.cli import main
from reeldex.jobs.acceptance import AcceptanceCheckError
from reeldex.search import requests
from reeldex.sources.bulk_files import read_bulk_files
from tests.small_catalog import change
from tests.support import make_df


def test_sync_stream_index_search_and_export(spark, small_dir, tmp_path, capsys):
    collection_arg = f"--collection={tmp_path}/movies"
    index_arg = f"--index={tmp_path}/index"
    data_arg = f"--data={small_dir}"
    assert (
        main(
            [
                "sync",
                f"--source={small_dir}",
                collection_arg,
                f"--state={tmp_path}/sync",
                "--cycles=1",
            ]
        )
        == 0
    )

    make_df(
        spark, [change(1, "f2", "2024-02-01", "Storms")], "film_change"
    ).write.parquet(f"{tmp_path}/inbox")
    path_args = [
        f"--inbox={tmp_path}/inbox",
        f"--target={tmp_path}/movies",
        f"--state={tmp_path}/stream",
    ]
    main(["stream", "film-changes", data_arg, *path_args, "--once"])
    main(["compact", collection_arg])
    main(["index", collection_arg, index_arg, data_arg])

    main(["search", collection_arg, index_arg, "--fuzzy", "--field=title", "strom"])
    (hit,) = map(json.loads, capsys.readouterr().out.splitlines())
    assert (hit["id"], hit["title"], hit["rank"], hit["total_hits"]) == (
        "f2",
        "Storms",
        1,
        1,
    )

    def get_cli_values(*args: str, key: str = "id") -> list:
        main(args)
        return [json.loads(line)[key] for line in capsys.readouterr().out.splitlines()]

    assert get_cli_values("lookup", collection_arg, "f2", key="title") == ["Storms"]
    assert get_cli_values("lookup", collection_arg, "--field=genres", "Sci-Fi") == [
        "f1",
        "f3",
        "f5",
    ]
    assert get_cli_values(
        "nested", collection_arg, index_arg, "actors", "--name=Dravo", "--name=Camp"
    ) == ["f1"]
    assert get_cli_values("facet", collection_arg, key="key") == ["Sci-Fi", "Comedy"]

    requests.request_table(spark, [requests.match("title", "storm")]).write.parquet(
        f"{tmp_path}/asked"
    )
    main(
        [
            "answer",
            collection_arg,
            index_arg,
            f"--requests={tmp_path}/asked",
            f"--output={tmp_path}/answers",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/answers/responses").first().hit_titles == [
        "Storms"
    ]

    (tmp_path / "expected.json").write_text('{"all_documents": {"observed": 6}}')
    with pytest.raises(AcceptanceCheckError, match="is 5, expected 6"):
        main(["check", collection_arg, index_arg, f"--expect={tmp_path}/expected.json"])

    main(["export", collection_arg, f"--output={tmp_path}/bulk"])
    assert read_bulk_files(spark, f"{tmp_path}/bulk").count() == 5


def test_failed_sync_cycle_returns_nonzero_exit_code(spark, tmp_path):
    path_args = [
        f"--source={tmp_path}/missing",
        f"--collection={tmp_path}/movies",
        f"--state={tmp_path}/state",
    ]
    assert main(["sync", *path_args, "--cycles=2", "--pause=0"]) == 1


def test_plans_are_listed_and_run_by_name(spark, small_dir, tmp_path, capsys):
    main(["plans"])
    assert "facets.genre_facet: The documents per genre" in capsys.readouterr().out
    main(
        [
            "run",
            "facets.genre_facet",
            f"--data={small_dir}",
            f"--output={tmp_path}/facet",
        ]
    )
    assert sorted(spark.read.parquet(f"{tmp_path}/facet").collect()) == [
        ("Comedy", 1, 2),
        ("Sci-Fi", 3, 1),
    ]
