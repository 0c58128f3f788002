import pytest

from ludolake.cli import main
from tests.builders import api_record, api_response, served, update
from tests.compare import collect_sorted_rows


def test_jobs_run_end_to_end_from_ingest_to_dashboard(spark, folder_of, tmp_path):
    responses = [
        api_response(1, 1, [api_record(1), api_record(2)]),
        api_response(1, 2, []),
    ]
    folder = folder_of(
        api_responses=responses, bronze_updates=[update(1, 2, 0, genres=["Racing"])]
    )
    root_arg = f"--root={tmp_path / 'lake'}"
    serving_arg = f"--serving={tmp_path / 'serving'}"
    output_path = tmp_path / "page"

    main(["ingest", f"--input={folder}", root_arg])
    main(["silver", root_arg, "--keep-keys"])
    main(["gold", root_arg])
    main(["merge", f"--input={folder}", root_arg])
    main(["export", root_arg, serving_arg])
    main(["load", f"--input={folder}", root_arg, serving_arg])
    main(
        [
            "dashboard",
            serving_arg,
            f"--output={output_path}",
            "--genre=Racing",
            "--platform=Windows",
        ]
    )

    assert collect_sorted_rows(
        spark.read.parquet(str(output_path / "top_games")), "game"
    ) == [("Game 2",)]


def test_query_command_forwards_supported_options(spark, folder_of, capsys):
    titles = {1: "Iron Tide", 2: "Paper Moon"}
    tables = served(
        *({"game_id": n, "name": title, "rating": 4.0} for n, title in titles.items())
    )
    main(["query", "search_top_games", f"--input={folder_of(**tables)}", "--term=moon"])
    stdout = capsys.readouterr().out
    assert "Paper Moon" in stdout and "Iron Tide" not in stdout


def test_unknown_query_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--input=anywhere"])
    assert "invalid choice" in capsys.readouterr().err
