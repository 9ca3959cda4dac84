"""Tests for the command-line interface."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from featureline.cli import build_parser, main, utc_time
from featureline.ml.registry import ModelRegistry
from featureline.plans.catalog import all_jobs
from featureline.plans.features.offline import read_feature_table


def parse(line):
    return build_parser().parse_args(line.split())


def test_parses_arguments_to_parameter_types():
    assert parse("point_in_time_join_ttl raw --ttl 36h").ttl == timedelta(hours=36)
    assert parse("hyperparameter_search raw --widths 8,4 2,2").widths == [
        (8, 4),
        (2, 2),
    ]
    timestamps = parse(
        "bureau_features_backfill raw --as-of 2017-03-01 2017-04-01T02:00+02:00"
    ).as_of
    assert timestamps == [datetime(2017, 3, 1), datetime(2017, 4, 1)]


def test_parses_time_relative_to_now():
    age = datetime.now(UTC).replace(tzinfo=None) - utc_time("now-15m")
    assert age.total_seconds() == pytest.approx(900, abs=5)


@pytest.mark.parametrize(
    "line",
    [
        "no_such_job raw",
        "point_in_time_join_ttl raw --ttl 3",
        "merge_bureau_delivery a b",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit):
        parse(line)


def test_missing_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="neither bureau.parquet nor bureau.csv"):
        main(["build_bureau_features", str(tmp_path)])


def test_tables_and_models_can_be_rolled_back(spark, small_dir, empty_dir, tmp_path):
    features_dir = str(tmp_path / "features")
    for data_dir in (small_dir, empty_dir):
        main(["build_bureau_features", data_dir, "--features-dir", features_dir])
    main(["restore_feature_table", features_dir, "bureau", "--version", "1"])
    assert read_feature_table(spark, features_dir, "bureau", version=2).isEmpty()
    assert not read_feature_table(spark, features_dir, "bureau").isEmpty()

    registry = ModelRegistry(spark, small_dir).copy_to(str(tmp_path / "registry"))
    main(["set_model_alias", registry.path, "--version", "2"])
    assert registry.resolve("prod") == 2


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"`{name}`" not in readme] == []
