"""Tests for report I/O, merge tables and shared storage."""

from types import SimpleNamespace

import pytest

from tests.helpers import assert_same_rows, list_part_files, rows_of
from wordsway.execution import create_local_df
from wordsway.operators.terms import STATISTICS_SCHEMA, sum_statistics
from wordsway.plans import saved_logistic
from wordsway.sources import storage
from wordsway.sources.merge_table import MergeTable
from wordsway.sources.progress import OutputFolder
from wordsway.sources.reports import read_report, write_report

REPORT_SCHEMA = "rank int, token string, weight double"


def test_report_round_trips_and_overwrites_previous_output(spark, tmp_path):
    tokens = ["null", "nan", "007", "1e5", "", None, " x ", 'a,"b"']
    tokens += ["c\nd\r\ne", "\\", "#", "مرحبا"]
    weights = [0.1 + 0.2, None, -1e-300, float("inf")]
    rows = [(rank, token, weights[rank % 4]) for rank, token in enumerate(tokens)]
    report_df = create_local_df(spark, rows, REPORT_SCHEMA)
    path = str(tmp_path / "report")
    write_report(report_df.limit(2), path)
    write_report(report_df, path)
    assert len(list_part_files(path)) == 1
    assert_same_rows(
        rows_of(read_report(spark, path, REPORT_SCHEMA)), rows_of(report_df)
    )


def test_missing_report_raises_by_default_and_warns_with_missing_ok(
    spark, tmp_path, caplog
):
    path = str(tmp_path / "absent")
    with pytest.raises(FileNotFoundError):
        read_report(spark, path, REPORT_SCHEMA)
    assert read_report(spark, path, REPORT_SCHEMA, missing_ok=True).count() == 0
    assert "missing report" in caplog.text


def test_sample_export_leaves_single_file_after_rerun(spark, medium_data, tmp_path):
    for _ in range(2):
        sample_df = saved_logistic.explanation_sample_export(
            spark, medium_data, str(tmp_path / "out")
        )
    assert len(list_part_files(tmp_path)) == 1 and sample_df.count() == 2_000


def make_statistics_delta(spark, token="tea"):
    return create_local_df(spark, [(token, 1, 1)], STATISTICS_SCHEMA)


def test_merge_table_commits_are_idempotent_across_compactions(spark, tmp_path):
    table = MergeTable(
        spark, str(tmp_path), STATISTICS_SCHEMA, sum_statistics, fan_in=3
    )
    assert table.last_batch() is None and table.read().count() == 0
    for commit_count, batch_id in enumerate(range(0, 28, 2), start=1):
        assert table.commit(batch_id, make_statistics_delta(spark))
        assert not table.commit(batch_id, make_statistics_delta(spark))
        assert table.read().collect() == [("tea", commit_count, commit_count)]
    assert not table.commit(3, make_statistics_delta(spark))
    assert sorted(row.term_count for row in table.read_unmerged().collect()) == [
        1,
        1,
        3,
        9,
    ]
    assert (
        len(table.superseded_folders()) == 2
        and len(list(tmp_path.glob("batch-*"))) == 6
    )


def test_merge_table_avoids_file_listing_and_deletes_only_own_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(storage, "matching_paths")
    for batch_ids in (range(1), range(1, 4)):
        table = MergeTable(
            spark, str(tmp_path), STATISTICS_SCHEMA, sum_statistics, fan_in=2
        )
        for batch_id in batch_ids:
            table.commit(batch_id, make_statistics_delta(spark))
    assert (tmp_path / "batch-0-tier-0").exists() and table.read().collect() == [
        ("tea", 4, 4)
    ]


def test_truncated_state_file_falls_back_to_previous_state(spark, tmp_path):
    storage.write_state(spark, str(tmp_path), {"step": 1})
    (tmp_path / "_state-0.json").write_text('{"step": 2, "seq')
    assert storage.read_state(spark, str(tmp_path))["step"] == 1
    storage.write_state(spark, str(tmp_path), {"step": 3})
    assert storage.read_state(spark, str(tmp_path))["step"] == 3


def test_merge_table_ignores_and_overwrites_uncommitted_data(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), STATISTICS_SCHEMA, sum_statistics)
    table.commit(0, make_statistics_delta(spark))
    make_statistics_delta(spark, "debris").write.parquet(
        str(tmp_path / "batch-1-tier-0")
    )
    assert table.last_batch() == 0 and table.read().count() == 1
    table.commit(1, make_statistics_delta(spark))
    assert table.read().collect() == [("tea", 2, 2)]


def test_work_folders_are_unique_and_under_shared_folder(spark):
    first, second = (storage.new_work_folder(spark, "job") for _ in range(2))
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_mounted_path_returns_none_for_local_path_on_cluster(
    spark, tmp_path, monkeypatch
):
    assert storage.mounted_path(spark, str(tmp_path)) == str(tmp_path)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert storage.mounted_path(spark, str(tmp_path)) is None


def test_mounted_path_resolves_only_shared_folder_paths_on_cluster(spark, monkeypatch):
    shared_folder = storage.get_shared_folder(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert (
        storage.mounted_path(spark, f"file://{shared_folder}/inbox")
        == f"{shared_folder}/inbox"
    )
    for external_path in (f"{shared_folder}-other/inbox", f"{shared_folder}/../inbox"):
        assert storage.mounted_path(spark, external_path) is None


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_truncated_json_file_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "cut.json").write_text('{"attempt": "a')
    assert storage.read_json_file(spark, str(tmp_path / "cut.json")) is None
    storage.write_json_file(spark, str(tmp_path / "whole.json"), {"word": "café"})
    assert storage.read_json_file(spark, str(tmp_path / "whole.json")) == {
        "word": "café"
    }


def test_rewriting_output_rebuilds_downstream_outputs(spark, tmp_path):
    def run_pipeline(resume: bool) -> list[str]:
        outputs = OutputFolder(spark, str(tmp_path), "same", resume)
        written_paths = []
        for name, *dependencies in (["model"], ["report", "model"], ["unrelated"]):
            outputs.produce(name, written_paths.append, *dependencies)
        return [path.rpartition("/")[2] for path in written_paths]

    assert run_pipeline(resume=True) == ["model", "report", "unrelated"]
    assert run_pipeline(resume=True) == []
    (tmp_path / "model" / "_finished.json").unlink()
    assert run_pipeline(resume=True) == ["model", "report"]
    assert run_pipeline(resume=False) == ["model", "report", "unrelated"]
