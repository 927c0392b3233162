import pytest

from tallyloom import cli


def run(spark, *args):
    cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    main_help = parser.format_help()
    for name in (*cli.BATCH_JOBS, *cli.STREAM_JOBS):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in main_help and name in capsys.readouterr().out


def test_job_that_writes_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["kfold_split", "--data-dir", "data"])
    assert "--output-dir" in capsys.readouterr().err


def test_passes_options_to_job_and_saves_result(spark, text_file, tmp_path):
    graph_path = text_file("graph", ["1 2", "2 3"])
    options = ["--source", 1, "--max-steps", 1, "--save", tmp_path / "result"]
    run(spark, "bfs_distances", "--graph-path", graph_path, *options)
    assert sorted(spark.read.parquet(f"{tmp_path}/result").collect()) == [
        (1, 0),
        (2, 1),
    ]


def test_streaming_job_processes_available_data_and_prints_result(
    spark, text_file, tmp_path, capsys
):
    text_file("in/book", ["echo echo"])
    run(
        spark,
        "stream_word_counts",
        "--inbox",
        tmp_path / "in",
        "--output-dir",
        tmp_path / "out",
    )
    assert "|echo|2  |" in capsys.readouterr().out
