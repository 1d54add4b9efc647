import pyarrow.parquet as pq
import pytest

from candor import cli
from candor.sources.run_log import RunLog


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(capsys.readouterr().out.split()) >= set(cli.JOBS)


def test_job_parameters_become_typed_options():
    args = cli.build_parser().parse_args(
        "log_training_trials in --work-dir out --max-iters 2 4".split()
    )
    assert (args.data_dir, args.work_dir, args.max_iters) == ("in", "out", [2, 4])


def test_result_is_written_to_output_path(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    cli.main(
        [
            "vocabulary_topk",
            awkward_dir,
            "--size",
            "2",
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert pq.read_table(tmp_path / "top").sort_by("term_index")[
        "term"
    ].to_pylist() == ["luxury", "room"]


def test_solver_options_propagate_to_saved_model(
    spark, awkward_dir, folder, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    options = (
        "--max-iter 3 --reg-param 0.5 --no-standardize --vocabulary-size 4".split()
    )
    cli.main(
        ["train_review_classifier", awkward_dir, "--work-dir", folder.path, *options]
    )
    run_log = RunLog(folder / "runs")
    saved_model = run_log.load_model(*run_log.model_run_ids()).regression
    assert (
        saved_model.getMaxIter(),
        saved_model.getRegParam(),
        saved_model.getStandardization(),
    ) == (3, 0.5, False)
    assert saved_model.numFeatures == 4
