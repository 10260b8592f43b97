"""Test message decoding and validation. The malformed payloads are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratebreaker.functions.time import (
    format_iso_timestamp,
    parse_epoch_text,
    period_begin,
    utc_date,
)
from ratebreaker.operators.messages import (
    decode,
    with_fetched_at,
    validate_records,
    with_item_count,
    with_token,
)
from tests.builders import make_dataframe, make_record, collect_sorted_rows, parse_token

# payload, token, data, quarantine reason
CASES = [
    ('{"device_token":"a","data":["x","y"]}', "a", ["x", "y"], None),
    ('{"device_token":"a","data":[]}', "a", [], None),
    ('{"device_token":"data","data":[""]}', "data", [""], None),
    (
        '{"device_token":"a","data":["data",":[","[]}"]}',
        "a",
        ["data", ":[", "[]}"],
        None,
    ),
    ('{"device_token":",","data":["",",","]}"]}', ",", ["", ",", "]}"], None),
    (
        ' {\n "data": ["it\'s", null], "device_token": "\\u00e9\\""}\n',
        'é"',
        ["it's", None],
        None,
    ),
    ('{"device\\u005ftoken":"📟"}', "📟", None, None),
    ('{"device_token":"None","data":null}', "None", None, None),
    ('{"device_token":"null"}', "null", None, None),
    ('{"device_token":"b","data":"[1]"}', "b", None, "data_type"),
    ('{"data":{"k":1},"device_token":"b"}', "b", None, "data_type"),
    (
        '{"device_token":"b","data":[1,null,{"k": 2}]}',
        "b",
        ["1", None, '{"k":2}'],
        "data_type",
    ),
    ('{"device_token":7}', "7", None, "token_type"),
    (
        '{"device_token":{"z": 1, "a": [true]}}',
        '{"z":1,"a":[true]}',
        None,
        "token_type",
    ),
    ('{"device_token":"","data":["x"]}', "", ["x"], "empty_token"),
    ('{"data":["x"]}', None, ["x"], "no_token"),
    ('{"device_token":null}', None, None, "no_token"),
    ('{"Device_Token":"a","body":{"device_token":"a"}}', None, None, "no_token"),
    ('[{"device_token":"a","data":["x"]}]', None, None, "not_object"),
    ("null", None, None, "not_object"),
    ('{"device_token":"a","data":["x"', None, None, "not_json"),
    ('{"device_token":"a","data":["x"]', None, None, "not_json"),
    ('{"device_token":"a","data":[tru]}', None, None, "not_json"),
    ('{"device_token":"a","data":["x",]}', None, None, "not_json"),
    ('{"device_token":"a","data":["raw\nline break"]}', None, None, "not_json"),
    ('{"device_token":"a","data":[NaN]}', None, None, "not_json"),
    ("no json", None, None, "not_json"),
    (" \t\r\n", None, None, "empty"),
    ("", None, None, "empty"),
    (None, None, None, "empty"),
]

_text = st.text("ab,:[]{}\" \\\n'é📟", max_size=6)
_values = st.recursive(
    st.none() | st.booleans() | st.integers(-9, 10**20) | st.text("ab", max_size=2),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text("kz", max_size=1), inner),
    max_leaves=4,
)
_fields = {
    "device_token": _text | _values,
    "data": st.lists(_text) | _values,
    "more": _values,
}
_payloads = st.builds(
    lambda message, json_options, truncate_at: json.dumps(message, **json_options)[
        :truncate_at
    ],
    st.fixed_dictionaries({}, optional=_fields),
    st.sampled_from(
        [{"separators": (",", ":")}, {"ensure_ascii": False}, {"indent": 1}]
    ),
    st.none() | st.none() | st.integers(-5, -1),
)


def create_payload_df(spark, payloads):
    return make_dataframe(
        spark,
        [make_record("", 0, record_id=n, payload=p) for n, p in enumerate(payloads)],
    )


def column(df, name):
    return [value for _, value in collect_sorted_rows(df, "record_id", name)]


def test_decoding_keeps_malformed_records_with_null_fields(spark):
    payloads, tokens, data, _ = map(list, zip(*CASES))
    records_df = create_payload_df(spark, payloads)
    item_counts = [None if items is None else len(items) for items in data]
    assert column(decode(records_df), "device_token") == tokens
    assert column(decode(records_df), "data") == data
    assert column(decode(records_df), "data_count") == item_counts
    assert column(with_token(records_df), "device_token") == tokens
    assert column(with_item_count(records_df), "data_count") == item_counts


def test_validation_returns_first_error_or_decoded_message(spark):
    validated_df = validate_records(
        create_payload_df(spark, [case[0] for case in CASES])
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            validated_df, "record_id", "device_token", "data", "reason"
        )
    ] == [
        (None, None, reason) if reason else (token, data, None)
        for _, token, data, reason in CASES
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(_payloads, min_size=25, max_size=60))
def test_all_decoders_match_reference_json_parser(spark, payloads):
    records_df = create_payload_df(spark, payloads)
    tokens = [parse_token({"payload": payload}) for payload in payloads]
    extracted_df = with_item_count(with_token(records_df))
    assert column(extracted_df, "device_token") == tokens
    fields = ["record_id", "device_token", "data_count"]
    assert collect_sorted_rows(decode(records_df), *fields) == collect_sorted_rows(
        extracted_df, *fields
    )
    valid_df = validate_records(records_df).filter("reason IS NULL").drop("reason")
    assert valid_df.exceptAll(decode(records_df).drop("data_count")).isEmpty()


def test_large_payloads_are_parsed_without_truncation(spark):
    messages = [
        {"device_token": "t" * 9000, "data": [item] * 50_000} for item in ("x", 'é"')
    ]
    payloads = [json.dumps(message, separators=(",", ":")) for message in messages]
    extracted_df = with_item_count(
        with_token(create_payload_df(spark, [*payloads, payloads[0][:-1]]))
    )
    assert collect_sorted_rows(extracted_df, "length(device_token)", "data_count") == [
        (None, None),
        (9000, 50_000),
        (9000, 50_000),
    ]


def test_timestamp_ntz_is_interpreted_as_utc(spark):
    # This timestamp falls in a DST gap in the session time zone.
    events_df = spark.createDataFrame(pa.table({"ts": ["2025-03-09 02:30:00.000001"]}))
    timestamped_df = with_fetched_at(
        events_df.withColumn("ts", F.col("ts").cast("timestamp_ntz")), "ts"
    )
    assert collect_sorted_rows(timestamped_df, "unix_micros(fetched_at)") == [
        (1_741_487_400_000_001,)
    ]


def test_fetched_at_defaults_to_current_time(spark):
    before = int(datetime.now().timestamp())
    [(fetched_at,)] = collect_sorted_rows(
        with_fetched_at(make_dataframe(spark, [make_record("a", 0)])),
        "unix_seconds(fetched_at)",
    )
    assert before <= fetched_at <= datetime.now().timestamp()


def test_time_arithmetic_rounds_down_before_the_epoch(spark):
    begin = period_begin(F.timestamp_micros(F.lit(-1)), 600)
    row = (
        spark.range(1)
        .select(begin, format_iso_timestamp(begin), utc_date(begin).cast("string"))
        .first()
    )
    assert tuple(row) == (-600, "1969-12-31T23:50:00", "1969-12-31")


def test_parse_epoch_text_accepts_only_ascii_digits(spark):
    valid_cases = {"007": 7, "9" * 18: 10**18 - 1}
    invalid_cases = dict.fromkeys(
        ["", " 1", "1\n", "+1", "-1", "1.0", "1e3", "٣", "9" * 19]
    )
    text_df = spark.createDataFrame(pa.table({"text": [*valid_cases, *invalid_cases]}))
    assert (
        dict(text_df.select("text", parse_epoch_text(F.col("text"))).collect())
        == valid_cases | invalid_cases
    )
