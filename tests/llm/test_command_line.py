from tallyloom import cli
from tallyloom.llm.__main__ import JOBS
from tests.llm.corpora import make_edge_case_documents


def test_cli_passes_options_to_corpus_job_and_saves_result(spark, odd_dir, tmp_path):
    argv = [
        "document_shards",
        "--data-dir",
        odd_dir,
        "--shards",
        "1",
        "--save",
        f"{tmp_path}/out",
    ]
    cli.run(spark, cli.build_parser(JOBS).parse_args(argv), JOBS)
    saved_df = spark.read.parquet(f"{tmp_path}/out")
    assert saved_df.groupBy("shard").count().collect() == [
        (0, len(make_edge_case_documents()))
    ]
