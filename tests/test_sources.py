"""Tests for reading raw input data. The malformed payloads and archives are synthetic."""

import io
import json
import zipfile
from datetime import date

import pyarrow as pa
import pytest
from tapeloom.sources.inputs import InputError, InputTables
from tapeloom.sources.news_feeds import (
    limit_articles_per_response,
    get_failed_feeds,
    explode_articles,
    parse_feeds,
)
from tapeloom.sources.option_chains import (
    explode_legs,
    get_failed_chains,
    parse_chains,
    stage_legs,
)
from tapeloom.sources.vendor_bars import validate_downloads
from tests.support.build import (
    REPORT_HEADER,
    archive_name,
    make_chain_payload,
    day,
    make_df,
    append_input_file,
    make_listings,
    utc_timestamp,
    values,
    make_zip,
)
from tests.support.compare import assert_same_rows


def make_parsed_chains(spark, *payloads):
    return parse_chains(
        make_df(
            spark,
            "option_chains",
            [(n, day(0), "A", 200, payload) for n, payload in enumerate(payloads)],
        )
    )


def make_parsed_feeds(spark, *responses):
    rows = [
        (n, utc_timestamp(0), rank, None, 200, payload)
        for n, (rank, payload) in enumerate(responses)
    ]
    return parse_feeds(make_df(spark, "news_responses", rows))


@pytest.mark.parametrize("case_sensitive", ["true", "false"])
def test_input_validation_ignores_column_case_and_drops_extra_columns(
    spark, tmp_path, case_sensitive
):
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", case_sensitive)
    append_input_file(
        tmp_path,
        "topic_phrases",
        pa.table({"TOPIC": ["trade"], "Note": ["x"], "Phrase": ["tariffs"]}),
    )
    phrases_df = InputTables(session, str(tmp_path)).checked("topic_phrases")
    assert phrases_df.first().asDict() == {"phrase": "tariffs", "topic": "trade"}


def test_missing_table_or_column_raises_input_error(spark, tmp_path):
    append_input_file(tmp_path, "topic_phrases", pa.table({"phrase": ["tariffs"]}))
    with pytest.raises(InputError, match="lacks the columns topic"):
        InputTables(spark, str(tmp_path)).checked("topic_phrases")
    with pytest.raises(InputError, match="bar_history is missing"):
        InputTables(spark, str(tmp_path)).checked("bar_history")


def test_download_validation_assigns_first_matching_status(spark):
    requests = [
        ("a.NS", "junk"),
        ("A.NS", "2025-02-30"),
        ("A.NS", "2025-01-07"),
        ("A.NS", "2025-01-06"),
    ]
    rows = [
        (n, day(0), ticker, date_str, float("nan"))
        for n, (ticker, date_str) in enumerate(requests)
    ]
    validated_df = validate_downloads(
        make_df(spark, "vendor_bars", rows), make_listings(spark, "A")
    )
    statuses = ["unknown_ticker", "bad_date", "future_date", "accepted"]
    assert values(validated_df, "row_id", "status", "open_price") == [
        (n, status, None) for n, status in enumerate(statuses)
    ]


def test_payload_must_be_single_json_value_matching_schema(spark):
    valid_payload = make_chain_payload({100: (1, 2)})
    malformed_payloads = [
        valid_payload[:-3],
        valid_payload + " x",
        valid_payload + "}",
        f"{valid_payload},{valid_payload}",
        f"[{valid_payload}]",
        "null",
        " ",
    ]
    malformed_payloads.append(valid_payload.replace('"', "'"))
    malformed_payloads.append(
        valid_payload.replace('"openInterest": 1', '"openInterest": "many"')
    )
    no_row_payloads = [
        "{}",
        '{"records": null}',
        '{"records": {"data": [null, {"CE": {}, "PE": {"lastPrice": 3}}]}}',
    ]
    parsed_df = make_parsed_chains(
        spark, None, "", *malformed_payloads, *no_row_payloads, f" {valid_payload}\n"
    )
    reasons = (
        ["empty_payload"] * 2
        + ["bad_json"] * len(malformed_payloads)
        + ["no_rows"] * len(no_row_payloads)
    )
    assert values(get_failed_chains(parsed_df), "response_id", "reason") == list(
        enumerate(reasons)
    )
    assert values(explode_legs(parsed_df), "response_id") == [len(reasons)] * 2


def test_rejects_mistyped_string_fields_and_trailing_content(spark):
    payloads = [
        '{"results":[{"title":{"a":1}}]}',
        '{"results":[{"title":"x"},{"title":123}]}',
        '{"results":[{"title":"x","pubDate":true}]}',
        '{"results":[{"title":"x"}]}],"closed":true} <html>',
        '{"results":[{"title":"x"}]},{"_seal":"guess"}]} <html>',
        '{"results":[{"title":"x"}]}],"other":[1',
        '{}],"values":[{"results":[{"title":"x"}]}',
    ]
    parsed_df = make_parsed_feeds(
        spark,
        *[(0, payload) for payload in payloads],
        (1, '[{"headline":["x"]}]'),
        (1, "[{}],[{}]"),
    )
    assert values(parsed_df, "reason") == ["bad_json"] * (len(payloads) + 2)

    valid_payload = make_chain_payload({100: (1, 2)})
    invalid_expiry_payloads = [
        valid_payload.replace('["30-Jan-2025"]', '[{"x":1}]'),
        valid_payload.replace('"30-Jan-2025", "openInterest', '5, "x'),
    ]
    assert (
        values(make_parsed_chains(spark, *invalid_expiry_payloads), "reason")
        == ["bad_json"] * 2
    )


def test_invalid_strike_becomes_null_without_rejecting_payload(spark):
    valid_strikes = {"12.5": 12.5, '"1e2"': 100.0, "7": 7.0, '"-0.5"': -0.5}
    strikes = valid_strikes | dict.fromkeys(
        ['"-"', '" 5"', '"5d"', '"NaN"', "1e999", "true", '{"a":1}', "[5]"]
    )
    items = ",".join(
        f'{{"CE":{{"strikePrice":{raw_strike}}}}}' for raw_strike in strikes
    )
    legs_df = explode_legs(
        make_parsed_chains(spark, f'{{"records":{{"data":[{items}]}}}}')
    )
    assert values(legs_df, "leg_no", "strike") == list(enumerate(strikes.values()))


def test_iso_timestamps_require_uppercase_designators(spark):
    timestamps = [
        "2025-01-06t01:00:00z",
        "2025-01-06T01:00:00z",
        "2025-01-06T01:00:00Z",
    ]
    parsed_df = make_parsed_feeds(
        spark,
        (
            2,
            json.dumps(
                {"articles": [{"publishedAt": timestamp} for timestamp in timestamps]}
            ),
        ),
    )
    assert values(explode_articles(parsed_df), "item_no", "published") == [
        (0, None),
        (1, None),
        (2, utc_timestamp(0, 1)),
    ]


def test_http_error_rejects_valid_payload(spark):
    payload = make_chain_payload({100: (1, 2)})
    responses = [(1, day(0), "A", 403, payload), (2, day(0), "A", None, payload)]
    parsed_df = parse_chains(make_df(spark, "option_chains", responses * 2))
    assert (
        values(get_failed_chains(parsed_df), "reason", "payload")
        == [("http_error", payload)] * 2
    )
    assert explode_legs(parsed_df).isEmpty()


def test_legs_are_numbered_call_first_and_missing_fields_use_defaults(spark):
    items = [
        {
            "PE": {"strikePrice": 5, "expiryDate": "-"},
            "CE": {"openInterest": 7, "expiryDate": "29-May-2025"},
        },
        {"CE": None, "PE": {"totalTradedVolume": 3}},
    ]
    legs_df = explode_legs(
        make_parsed_chains(spark, json.dumps({"records": {"data": items}}))
    )
    columns = [
        "leg_no",
        "option_type",
        "strike",
        "expiry_date",
        "open_interest",
        "volume",
        "front_expiry",
    ]
    assert values(legs_df, *columns) == [
        (0, "CE", None, date(2025, 5, 29), 7, 0, "N/A"),
        (1, "PE", 5.0, None, 0, 0, "N/A"),
        (2, "PE", None, None, 0, 3, "N/A"),
    ]


def test_csv_staging_round_trip_preserves_values(spark, tmp_path):
    symbols = [
        "A&B",
        " padded ",
        "",
        'say "x", y',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash\\",
        "symbol",
        "Ωmega",
        "#1",
    ]
    rows = [
        (
            n,
            day(0),
            symbol,
            200,
            make_chain_payload({0.1 + 0.2: (2**60, 0), None: (1, 1)}),
        )
        for n, symbol in enumerate(symbols)
    ]
    legs_df = explode_legs(parse_chains(make_df(spark, "option_chains", rows)))
    staged_df = stage_legs(legs_df, str(tmp_path / "legs"))
    assert_same_rows(staged_df, legs_df.select(*staged_df.columns), tolerance=0)
    assert (
        next((tmp_path / "legs").glob("*.csv"))
        .read_text()
        .startswith("response_id,leg_no,symbol,")
    )


def test_each_feed_uses_its_own_schema_and_timestamp_format(spark):
    search_results = [
        {"title": "c", "publishedAt": "2025-01-06T09:00:00Z"},
        {"publishedAt": "2025-01-06T24:00:00Z"},
    ]
    parsed_df = make_parsed_feeds(
        spark,
        (
            0,
            '{"results": [{"title": "caf\\u00e9", "pubDate": "2025-01-06 09:00:00"}, {"pubDate": "2025-01-06"}]}',
        ),
        (
            1,
            '[{"headline": " b ", "datetime": 1736154000}, {"headline": null, "datetime": 1736154000000000}]',
        ),
        (2, json.dumps({"articles": search_results})),
        (1, '{"headline": "an object where a list belongs"}'),
        (2, '{"results": [{"title": "the shape of another feed"}]}'),
    )
    expected_by_feed = [
        [(n, 0, title, utc_timestamp(0, 9)), (n, 1, "", None)]
        for n, title in enumerate(["café", " b ", "c"])
    ]
    assert values(
        explode_articles(parsed_df), "response_id", "item_no", "title", "published"
    ) == sum(expected_by_feed, [])
    assert values(get_failed_feeds(parsed_df), "response_id", "reason") == [
        (3, "bad_json"),
        (4, "no_rows"),
    ]


def test_article_limit_reports_dropped_count(spark):
    parsed_df = make_parsed_feeds(
        spark,
        (2, json.dumps({"articles": [{}] * 5})),
        (2, json.dumps({"articles": [{}]})),
    )
    retained_rows = values(
        limit_articles_per_response(parsed_df, 2), "response_id", "item_no", "cut_count"
    )
    assert retained_rows == [(0, 0, 3), (0, 1, 3), (1, 0, 0)]
