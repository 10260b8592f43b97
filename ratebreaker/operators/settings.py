"""Parsing and validation of versioned job settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebreaker.config import MAX_SETTING, InvalidSettings, Settings
from ratebreaker.functions.payload import json_field, json_type

_SETTING_TYPES = {
    "trigger_interval_sec": "int",
    "window_size_minute": "int",
    "db_threshold": "bigint",
    "device_threshold": "bigint",
}


def parse_settings(versions: DataFrame) -> DataFrame:
    """Parse the four settings into columns and report any validation error in `problem`.

    A setting is null unless it is a JSON integer between 1 and `MAX_SETTING`. `problem` is
    'not_object', the name of the first invalid setting, or null if the version is valid.
    """
    parsed_json = F.try_parse_json("settings_json")
    setting_cols = {
        name: _parse_positive_integer(parsed_json, name).cast(data_type)
        for name, data_type in _SETTING_TYPES.items()
    }
    validation_error = F.when(
        ~json_type(parsed_json).eqNullSafe("object"), "not_object"
    )
    for name in Settings.names():
        validation_error = validation_error.when(F.col(name).isNull(), name)
    return versions.withColumns(setting_cols).withColumn("problem", validation_error)


def validate_settings(versions: DataFrame) -> DataFrame:
    """Report each version's values, its validation result, and whether it is the current one."""
    latest_version = versions.agg(F.max("settings_version")).scalar()
    return parse_settings(versions).select(
        "settings_version",
        *Settings.names(),
        "problem",
        F.col("problem").isNull().alias("is_valid"),
        (F.col("settings_version") == latest_version).alias("is_current"),
    )


def filter_valid_settings(versions: DataFrame) -> DataFrame:
    """Return the settings versions that pass validation."""
    valid_df = parse_settings(versions).filter(F.col("problem").isNull())
    return valid_df.select("settings_version", "saved_at", *Settings.names())


def get_current_settings(versions: DataFrame) -> Settings:
    """Return the latest settings version. Raises if it is invalid, rather than using an older one."""
    latest_row = (
        versions.orderBy(F.desc("settings_version")).select("settings_json").first()
    )
    if latest_row is None:
        raise InvalidSettings("no settings have been saved")
    return Settings.from_json(latest_row["settings_json"])


def _parse_positive_integer(parsed_json: Column, name: str) -> Column:
    field = json_field(parsed_json, name)
    number = field.try_cast("bigint")
    return F.when(
        (F.schema_of_variant(field) == "BIGINT") & number.between(1, MAX_SETTING),
        number,
    )
