"""Known answers for the text columns cleaned for export."""

from __future__ import annotations

from cinelake.plans import raters

RATERS = [(1, 30, " f\t", "Señor & Co", "1 2 "), (1, None, None, "  ", "É")]
FILMS = [(7, " Amélie <1> ", "", None, "http://x/é?a&b ")]


def test_each_column_follows_its_rules(spark, tmp_dir):
    spark.createDataFrame(RATERS, "id_user bigint, age int, gender string, occupation string, zip_code string").write.parquet(
        f"{tmp_dir}/raters.parquet"
    )
    columns = "id_movie bigint, title string, release_date string, video_release_date string, imdb_url string"
    spark.createDataFrame(FILMS, columns).write.parquet(f"{tmp_dir}/movies.parquet")
    found = [tuple(r) for r in raters.prepare_rater_text(spark, tmp_dir).collect()]
    assert sorted(found, key=str) == sorted([
        ("raters", 1, "gender", "F"), ("raters", 1, "occupation", "senor &amp; co"), ("raters", 1, "zip_code", "1 2"),
        ("raters", 1, "gender", None), ("raters", 1, "occupation", ""), ("raters", 1, "zip_code", "E"),
        ("movies", 7, "title", "Amelie &lt;1&gt;"), ("movies", 7, "release_date", ""),
        ("movies", 7, "video_release_date", None), ("movies", 7, "imdb_url", "http://x/é?a&amp;b"),
    ], key=str)
    raters.prepare_rater_text_job(spark, tmp_dir, f"{tmp_dir}/cleaned")
    assert {(r.id_user, r.age, r.gender) for r in spark.read.parquet(f"{tmp_dir}/cleaned/raters").collect()} == {
        (1, 30, "F"), (1, None, None)
    }
