"""End-to-end CLI tests, from a CSV file of synthetic posts to explanations of new texts."""

from wordsway.cli import main
from wordsway.execution import create_local_df
from wordsway.study import read_evaluation


def test_study_saves_model_that_explains_new_texts(spark, tmp_path):
    records = [
        f'{4 * (n % 2)},{n},d,q,u,"{["bad", "good"][n % 2]} ""tea"" day"'
        for n in range(80)
    ]
    (tmp_path / "posts.csv").write_text("\n".join(records))
    (tmp_path / "stop.txt").write_text("day\n")
    study_dir = f"{tmp_path}/study"
    options = ["--quote-escape", "doubled", "--stop-words", f"{tmp_path}/stop.txt"]
    main(["study", f"{tmp_path}/posts.csv", study_dir, *options], spark)
    assert [row.accuracy for row in read_evaluation(spark, study_dir).collect()] == [
        1,
        1,
    ]

    texts_df = create_local_df(spark, [("a", "A good day")], "id string, body string")
    texts_df.write.parquet(f"{tmp_path}/texts")
    paths = [
        f"{study_dir}/models/Logistic Regression",
        f"{tmp_path}/texts",
        f"{tmp_path}/explained",
    ]
    main(["explain", *paths, "--key", "id", "--text", "body"], spark)
    result = spark.read.json(f"{tmp_path}/explained/explanations").first()
    assert result.prediction == 1 and [pair.token for pair in result.explanations] == [
        "good"
    ]


def test_jobs_can_be_listed_and_run(spark, small_data, tmp_path, capsys):
    main(["jobs"])
    assert "cleaning_counts" in capsys.readouterr().out
    main(
        ["run", "cleaning_counts", small_data, "--output", f"{tmp_path}/counts"], spark
    )
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 6
