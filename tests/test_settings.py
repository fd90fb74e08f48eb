"""Tests for settings files and the Spark session's shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from paceline import DEFAULTS, load_settings
from paceline.session import CHECKPOINT_DIR_KEY, get_checkpoint_dir, get_unique_work_dir


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("club.json", '{"pmc": {"ctl_days": 28}, "acwr": null, "week_anchor": "sun"}'),
        (
            "club.yaml",
            "timezone: UTC\nweek_anchor: sun\npmc:\n  ctl_days: 28\n  seed_days: 0\n",
        ),
    ],
)
def test_settings_file_overrides_individual_fields(tmp_path, name, text):
    (tmp_path / name).write_text(text)
    settings = load_settings(str(tmp_path / name))

    assert (settings.pmc.ctl_days, settings.pmc.atl_days, settings.week_anchor) == (
        28,
        7,
        "sun",
    )
    assert settings.acwr == DEFAULTS.acwr


@pytest.mark.parametrize(
    "overrides",
    [
        {"pmc": {"ctl_dayz": 28}},
        {"pmc": {"atl_days": 0}},
        {"pmc": {"ctl_days": 10.9}},
        {"pmc": {"ctl_days": True}},
        {"pmc": 28},
        {"sports": "run"},
        {"week_anchor": "Monday"},
        {"sports": ["Trail run"]},
        {"zones": {"edges_pct_lthr": [0, 1, 2]}},
        {"zones": {"edges_pct_lthr": [0, 1, 1], "labels": ["easy", "hard"]}},
    ],
)
def test_invalid_settings_are_rejected(overrides):
    with pytest.raises(ValueError):
        DEFAULTS.merged(overrides)


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = get_unique_work_dir(spark, "job")
    second_dir = get_unique_work_dir(spark, "job")

    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get(CHECKPOINT_DIR_KEY))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
