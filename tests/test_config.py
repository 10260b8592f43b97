from __future__ import annotations

import json

import pytest

from ratebreaker import InvalidSettings, Limits, Settings
from ratebreaker.operators.settings import get_current_settings, validate_settings
from ratebreaker.session import session_settings
from tests.awkward import make_edge_case_tables
from tests.builders import at, make_dataframe

SAVED_CONFIG = {
    "trigger_interval_sec": 30,
    "window_size_minute": 7,
    "db_threshold": 100,
    "device_threshold": 10,
}


def test_settings_provide_limits_and_ignore_extra_keys():
    settings = Settings.from_json(json.dumps({**SAVED_CONFIG, "note": "x"}))
    assert settings.limits == Limits(
        window_seconds=420, db_threshold=100, device_threshold=10
    )


@pytest.mark.parametrize("name", SAVED_CONFIG)
@pytest.mark.parametrize("value", [None, 0, -1, 1.0, "5", True, 2**31])
def test_every_setting_must_be_a_positive_integer(name, value):
    with pytest.raises(InvalidSettings):
        Settings.from_json(json.dumps({**SAVED_CONFIG, name: value}))


def test_validation_report_matches_settings_parser(spark):
    def is_valid(settings_json):
        try:
            return bool(Settings.from_json(settings_json))
        except InvalidSettings:
            return False

    versions = make_edge_case_tables()["job_settings"]
    report_rows = validate_settings(
        make_dataframe(spark, versions, "job_settings")
    ).collect()
    assert {row.settings_version: row.is_valid for row in report_rows} == {
        version: is_valid(settings_json) for version, _, settings_json in versions
    }


@pytest.mark.parametrize("constant", ["NaN", "Infinity", "-Infinity"])
def test_rejects_nonstandard_json_constants_even_in_extra_keys(spark, constant):
    settings_json = json.dumps({**SAVED_CONFIG, "x": float(constant)})
    with pytest.raises(InvalidSettings, match="not JSON"):
        Settings.from_json(settings_json)
    report_df = validate_settings(
        make_dataframe(spark, [(1, at(0), settings_json)], "job_settings")
    )
    assert report_df.first().problem == "not_object"


def test_invalid_current_version_does_not_fall_back_to_older_version(spark):
    versions = [(1, at(9), json.dumps(SAVED_CONFIG)), (2, at(0), "{}")]
    assert get_current_settings(
        make_dataframe(spark, versions[:1], "job_settings")
    ) == Settings(**SAVED_CONFIG)
    for saved_versions in (versions, []):
        with pytest.raises(InvalidSettings):
            get_current_settings(make_dataframe(spark, saved_versions, "job_settings"))


def test_session_settings_are_restored_after_failure(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    with pytest.raises(OSError), session_settings(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
        raise OSError
    assert {key: spark.conf.get(key, None) for key in overrides} == original_conf
