"""The command-line runner finds every job and writes a result."""

from cinelake import __main__ as cli


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "top_cooccurring_movies:" in out and "load_movie_dataset:" in out
    assert len(cli.jobs()) >= 65


def test_runs_a_job(spark, data_root, tmp_dir):
    assert cli.main(["latest_ratings", f"{data_root}/sf0.001", f"{tmp_dir}/out"]) == 0
    assert spark.read.parquet(f"{tmp_dir}/out").columns == ["id_user", "id_movie", "rating", "time_stamp"]
