"""End-to-end tests for the study pipeline's outputs, reruns and restarts."""

import json
import shutil
from collections import defaultdict
from dataclasses import replace

import pytest

from tests.helpers import assert_same_rows, list_part_files, rows_of, run_sql
from wordsway import study
from wordsway.charts import write_chart_series
from wordsway.models.forest_training import ForestTrainer
from wordsway.models.logistic import LogisticTrainer
from wordsway.plans import inputs, loading, studies, studies_sql
from wordsway.study import StudySettings, read_outputs, run_study
from wordsway.term_reports import read_chart_series

FAST_SETTINGS = StudySettings(
    logistic=LogisticTrainer(max_iterations=5),
    forest=ForestTrainer(trees=5, max_depth=2),
    explained_posts=20,
)


def row_counts(spark, folder) -> dict[str, int]:
    return {name: df.count() for name, df in read_outputs(spark, str(folder)).items()}


def fail(*_):
    raise RuntimeError("made-up failure")


def test_study_from_files_writes_every_report(spark, medium_data, tmp_path):
    report = studies.sentiment_study(spark, medium_data, str(tmp_path)).collect()
    assert [row.model for row in report] == ["Logistic Regression", "Random Forest"]
    corpus_rows = loading.load_labelled_corpus(spark, medium_data).count()
    for row in report:
        assert row.corpus_rows == corpus_rows and row.recall == row.accuracy > 0.7
        assert row.train_seconds > 0 and row.predict_seconds > 0

    counts = row_counts(spark, tmp_path)
    assert counts["predictions"] == 2 * counts["explanations"]
    assert counts["explanations"] == pytest.approx(0.3 * corpus_rows, rel=0.1)
    assert counts["confusion_matrices"] == 8
    (sample_file,) = list_part_files(tmp_path / "explanations")
    assert "top_pos_tokens" in json.loads(sample_file.read_text().partition("\n")[0])
    (results_file,) = list_part_files(tmp_path / "evaluation_results")
    assert results_file.read_text().startswith(
        "model,corpus_rows,accuracy,precision,recall,f1,"
    )
    assert read_chart_series(spark, str(tmp_path)).count() == 20 + 20 + 30


def test_completed_study_produces_all_chart_series(spark, small_data, tmp_path, caplog):
    with pytest.raises(FileNotFoundError):
        write_chart_series(spark, str(tmp_path))
    series = defaultdict(dict)
    for row in sorted(
        studies.study_chart_series(spark, small_data, str(tmp_path)).collect()
    ):
        series[row.model, row.chart][row.item] = row.value
        assert row.position == len(series[row.model, row.chart])
    for model in ("Logistic Regression", "Random Forest"):
        metrics = series.pop((model, "metrics"))
        confusion = series.pop((model, "confusion"))
        assert list(metrics) == ["accuracy", "precision", "recall", "f1"]
        assert list(confusion) == ["00", "01", "10", "11"]
        assert metrics["accuracy"] == (confusion["00"] + confusion["11"]) / sum(
            confusion.values()
        )
        assert list(series.pop((model, "timing"))) == [
            "train_seconds",
            "predict_seconds",
        ]
    assert {key: len(values) for key, values in series.items()} == {
        ("Logistic Regression", "top_positive"): 20,
        ("Logistic Regression", "top_negative"): 20,
        ("Random Forest", "importance"): 30,
    }
    shutil.rmtree(tmp_path / "rf_top_features")
    assert (
        write_chart_series(spark, str(tmp_path)).count() == 60
        and "missing" in caplog.text
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_resumed_study_produces_complete_outputs(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(data_dir, studies_sql.SENTIMENT_STUDY_RESTART).to_pylist()
    assert_same_rows(
        rows_of(studies.sentiment_study_restart(spark, data_dir)), expected
    )


def test_restart_preserves_completed_outputs_and_overwrites_partial_output(
    spark, small_data, tmp_path, monkeypatch
):
    def write_partial_and_fail(explanations, path, single_file):
        explanations.limit(3).write.json(path)
        fail()

    corpus = inputs.split_corpus(spark, small_data)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        patch.setattr(study, "write_explanations", write_partial_and_fail)
        run_study(corpus, str(tmp_path), FAST_SETTINGS)
    partial_files = set(list_part_files(tmp_path / "explanations"))
    completed_files = set(list_part_files(tmp_path)) - partial_files

    monkeypatch.setattr(LogisticTrainer, "fit", fail)
    run_study(corpus.limit(0), str(tmp_path), FAST_SETTINGS, resume=True)
    assert completed_files < set(list_part_files(tmp_path)) and not partial_files & set(
        list_part_files(tmp_path)
    )
    counts = row_counts(spark, tmp_path)
    assert counts["explanations"] == 20
    assert counts["predictions"] == 2 * corpus.filter("split = 'test'").count()


def test_resume_does_not_reuse_stale_outputs_from_previous_study(
    spark, small_data, tmp_path
):
    corpus = inputs.split_corpus(spark, small_data)
    run_study(corpus, str(tmp_path), FAST_SETTINGS)
    subset_df = corpus.filter("row_id > 300")
    run_study(subset_df, str(tmp_path), FAST_SETTINGS, stop_after_logistic=True)
    with pytest.raises(ValueError, match="other parameters"):
        run_study(
            subset_df,
            str(tmp_path),
            replace(FAST_SETTINGS, explained_posts=1),
            resume=True,
        )
    run_study(subset_df, str(tmp_path), FAST_SETTINGS, resume=True)
    assert (
        row_counts(spark, tmp_path)["predictions"]
        == 2 * subset_df.filter("split = 'test'").count()
    )
    report_df = read_outputs(spark, str(tmp_path))["evaluation_results"]
    assert [row.corpus_rows for row in report_df.collect()] == [subset_df.count()] * 2
