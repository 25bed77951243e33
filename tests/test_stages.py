from datetime import timedelta

import pytest

from tests import brute_force
from tests.market import START, random_walk_bars, periodic_bars, write_tables
from tests.support import assert_rows_equal, to_pandas
from wickline import cli
from wickline.errors import MissingInputError
from wickline.jobs import stages
from wickline.sources.tables import DOWNLOAD_ROWS, DOWNLOADS
from wickline.storage import VersionedStore

BARS = (
    periodic_bars("A", 400)
    + random_walk_bars("short", 60)
    + random_walk_bars("single", 1)
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    fields = ("Open", "High", "Low", "Close", "Volume")
    download_request = (
        1,
        ["A", "short", "single", "silent"],
        START.date(),
        START.date() + timedelta(30),
        START,
    )
    download_rows = [
        (
            1,
            row_no,
            ts,
            [(field, symbol, float(value)) for field, value in zip(fields, values)],
        )
        for row_no, (symbol, ts, *values) in enumerate(BARS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("in"),
        downloads=[download_request],
        download_rows=download_rows,
        price_bars=BARS,
    )


def versions(spark, work_dir):
    return [
        VersionedStore(spark, f"{work_dir}/{stage}").numbers()
        for stage in stages.STAGES
    ]


def test_interrupted_run_preserves_completed_stages(
    spark, tables, tmp_path, monkeypatch
):
    work_dir = str(tmp_path)
    input_paths = (DOWNLOADS.path_in(tables), DOWNLOAD_ROWS.path_in(tables))

    def fail_after_partial_write(spark, features, model):
        spark.range(1).write.parquet(f"{model}/v00000001/model")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stages, "train_trend_model", fail_after_partial_write)
        stages.run_stages(spark, work_dir, *input_paths)
    assert versions(spark, work_dir) == [[1], [2], [], []]
    with pytest.raises(MissingInputError, match="train stage first"):
        stages.run_stages(spark, work_dir, only="evaluate")

    for _ in range(2):
        stages.run_stages(spark, work_dir, *input_paths)
        assert versions(spark, work_dir) == [[1], [2], [3], [4]]

    summary = to_pandas(stages.stage_summary(spark, work_dir), "symbol")
    features = brute_force.load_feature_table(tables)
    split_counts = brute_force.samples(features).split.value_counts()
    eval_samples = brute_force.samples(features, 1, 0.0005)
    test_targets = eval_samples.target[eval_samples.split == "test"]
    assert summary.drop(columns="accuracy").values.tolist() == [
        [
            "A",
            400,
            351,
            split_counts.train,
            split_counts.val,
            len(test_targets),
            *((test_targets == label).sum() for label in range(3)),
        ],
        ["short", 60, 11, 0, 0, 0, 0, 0, 0],
        ["single", 1, 0, 0, 0, 0, 0, 0, 0],
    ]
    assert summary.accuracy[0] > 0.6 and summary.accuracy[1:].isna().all()

    stages.run_stages(spark, work_dir, only="train")
    stages.run_stages(spark, work_dir)
    assert versions(spark, work_dir) == [[1], [2], [3, 5], [4, 6]]
    assert_rows_equal(stages.stage_summary(spark, work_dir), summary)


def test_cli_reports_missing_upstream_stage(spark, tmp_path, capsys):
    assert cli.main(["stages", str(tmp_path), "--only", "features"]) == 1
    assert "Run the ingest stage first" in capsys.readouterr().err


def test_cli_runs_jobs_and_queries(spark, tables, tmp_path):
    assert cli.main(["query", "series_head", tables, "--save", f"{tmp_path}/head"]) == 0
    assert spark.read.parquet(f"{tmp_path}/head").count() == 11
    assert (
        cli.main(
            [
                "stream-labels",
                f"{tables}/price_bars.parquet",
                str(tmp_path),
                "--labels",
                "100,0.01",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/results/*/rows").count() == 300
