"""Tests for strict JSON decoding. All messages, including malformed ones, are synthetic."""

import json
import random

from clicksieve.operators.decoding import (
    MESSAGE_FIELDS,
    validate_messages,
    validate_partner_lines,
)
from tests.support import make_message, rows

VALID_MESSAGE = make_message("10.0.0.1", 1500, 7)


def decode_with_spark(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "n long, msg_value string")
    return [
        error or tuple(fields) for _, _, *fields, error in rows(validate_messages(df))
    ]


def decode_with_python(text):
    if not text.strip(" \t\r\n"):
        return "empty"
    try:
        parsed = json.loads(text, parse_constant=int)
    except ValueError:
        return "not_object"
    if not isinstance(parsed, dict):
        return "not_object"
    values = tuple(parsed.get(name) for name in MESSAGE_FIELDS)
    if None in values:
        return "missing_field"
    if tuple(map(type, values)) != (int, int, str, str):
        return "wrong_type"
    return (
        values
        if all(-(2**63) <= number < 2**63 for number in values[:2])
        else "wrong_type"
    )


def assert_decodes_like_python(spark, texts):
    for text, result in zip(texts, decode_with_spark(spark, texts), strict=True):
        assert result == decode_with_python(text), text


def test_reports_error_code_for_each_invalid_message(spark):
    expected = {
        None: "empty",
        " \r\n": "empty",
        VALID_MESSAGE[:-1]: "not_object",
        VALID_MESSAGE + " and more": "not_object",
        VALID_MESSAGE.replace('"', "'"): "not_object",
        VALID_MESSAGE.replace("typeID", "typeid"): "missing_field",
        VALID_MESSAGE.replace('"10.0.0.1"', "5"): "wrong_type",
        VALID_MESSAGE: (1500, 7, "10.0.0.1", "click"),
    }
    assert decode_with_spark(spark, list(expected)) == list(expected.values())


def test_integers_must_fit_in_64_bits(spark):
    boundary_values = [
        0,
        -1,
        10**18 - 1,
        10**18,
        2**63 - 1,
        2**63,
        -(2**63),
        -(2**63) - 1,
        10**50,
    ]
    edge_case_literals = [
        "-0",
        "01",
        "+1",
        "1.5",
        "1e400",
        "NaN",
        "true",
        '"soon"',
        "[1]",
    ]
    assert_decodes_like_python(
        spark,
        [
            VALID_MESSAGE.replace("1500", str(n))
            for n in boundary_values + edge_case_literals
        ],
    )


def test_decoding_preserves_all_string_characters(spark):
    values = [
        "",
        " a ",
        'q"uote',
        "back\\slash",
        "a:b,c}",
        "\t\n\x00",
        "ü\u2028\U0001f916",
    ]
    values.append("x" * 30_000)
    escaped = [make_message(value, 1, 2, value) for value in values]
    unescaped = [json.dumps(json.loads(text), ensure_ascii=False) for text in escaped]
    assert_decodes_like_python(spark, escaped + unescaped)


def test_rejects_trailing_content_and_wrapped_messages(spark):
    suffixes = [
        "]",
        ",",
        ",null",
        ',{"_seal":"0"}]',
        f",{VALID_MESSAGE}",
        VALID_MESSAGE,
        " // note",
        "\x00",
        "\u00a0",
    ]
    wrapped = [
        f"[{VALID_MESSAGE}]",
        json.dumps(VALID_MESSAGE),
        f'{{"inner": {VALID_MESSAGE}}}',
        f"\ufeff{VALID_MESSAGE}",
        "null",
    ]
    assert_decodes_like_python(
        spark, [VALID_MESSAGE + suffix for suffix in suffixes] + wrapped
    )


def test_fuzzed_messages_match_python_decoder(spark):
    rng, texts = random.Random(1), []
    for _ in range(4000):
        text = rng.choice(
            [
                VALID_MESSAGE,
                VALID_MESSAGE.replace(" ", ""),
                VALID_MESSAGE[:-1] + ', "more": [1, {"a": 2}]}',
            ]
        )
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *'{}[]":,\\ \t\n-09x'])
            text = text[:pos] + inserted + text[pos + rng.randint(0, 1) :]
        texts.append(text)
    assert_decodes_like_python(spark, texts)


def test_partner_event_time_must_be_string_of_one_to_ten_digits(spark):
    times = ["0", "0000000012", "9" * 10, "9" * 11, "", "-1", "12\n", "١٢", 12]
    texts = [
        json.dumps({"type": "", "ip": "", "event_time": time, "url": ""})
        for time in times
    ]
    lines = spark.createDataFrame(list(enumerate(texts)), "n long, line_text string")
    validated = rows(validate_partner_lines(lines), "n", "fault", "event_s")
    results = [error or event_s for _, error, event_s in validated]
    assert results == [0, 12, 10**10 - 1, *["bad_time"] * 5, "wrong_type"]
