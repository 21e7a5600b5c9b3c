"""Tests for strict JSON parsing. All inputs are synthetic, and some are deliberately malformed."""

import json
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support import TEST_BATCH_ID, create_df, collect_rows, utc
from tillhouse.datasets import (
    BIGINT,
    HEADERS,
    INT,
    MONEY,
    SALE_SCHEMA,
    STRING,
    STRING_ARRAY,
)
from tillhouse.errors import SettingsError
from tillhouse.functions import strict_json
from tillhouse.operators.conform import conform_lines, nullify_invalid_records


def create_numbered_df(spark, lines):
    return create_df(spark, "number int, raw_line string", enumerate(lines))


def evaluate_on_records(spark, lines, column):
    parsed_df = strict_json.with_parsed_record(
        create_numbered_df(spark, lines), "raw_line"
    )
    return [value for _, value in collect_rows(parsed_df, "number", column)]


def test_only_single_complete_json_object_is_parsed_as_record(spark):
    valid = ["{}", ' {"a" : 1}\t\r\n', '{"a":"}]"}', '{"":null}', '{"a":1,"a":2}']
    invalid = [
        None,
        "",
        "null",
        "1",
        '"{}"',
        "[{}]",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},1]",
    ]
    invalid += [
        "{'a':1}",
        "{a:1}",
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\t"}',
        "{}//",
    ]
    is_parsed = evaluate_on_records(spark, valid + invalid, col("record").isNotNull())
    assert is_parsed == [True] * len(valid) + [False] * len(invalid)


NULL_ITEM = {"product_sku": None, "quantity": None, "amount": None}


@pytest.mark.parametrize(
    ("kind", "fitting", "unfitting"),
    [
        (
            STRING,
            {'"001"': "001", '""': "", '"\\u00e9\\n"': "é\n"},
            ["1", "true", '["a"]', "{}"],
        ),
        (
            INT,
            {
                "2": 2,
                "2.0": 2,
                "100.00": 100,
                "2e1": 20,
                "-0.0": 0,
                "2147483647": 2**31 - 1,
            },
            [
                "2.5",
                '"2"',
                "true",
                "2147483648",
                "1e10",
                "1e-1",
                "2.00000000000000000001",
                "1e999",
            ],
        ),
        (
            BIGINT,
            {
                "9223372036854775807": 2**63 - 1,
                "0e999": 0,
                "-1200E-2": -12,
                "1." + "0" * 50: 1,
            },
            [
                "9223372036854775808",
                "1e19",
                "1e-999999999",
                "1e99999999999",
                "1." + "0" * 50 + "1",
            ],
        ),
        (
            MONEY,
            {
                "3": Decimal(3),
                "1.00005": Decimal("1.0001"),
                "-1.00005": Decimal("-1.0001"),
                "1.00004999999999999999999": Decimal(1),
                "5e-5": Decimal("0.0001"),
                "99999999999999.99994": Decimal("99999999999999.9999"),
            },
            ['"1.5"', "false", "99999999999999.99995", "1e14", "1e999", "[1]"],
        ),
        (
            STRING_ARRAY,
            {"[]": [], "[null]": [None], '["b",null,"b"]': ["b", None, "b"]},
            ['"a"', "[1]", '["a",1]', '[["a"]]', '["a",true]', '"[]"'],
        ),
        (
            SALE_SCHEMA["items"].dataType,
            {
                "[]": [],
                "[7,null]": [NULL_ITEM] * 2,
                '[{"quantity":2,"amount":"x"}]': [{**NULL_ITEM, "quantity": 2}],
            },
            ["{}", '"[]"'],
        ),
    ],
    ids=["text", "int", "bigint", "money", "texts", "items"],
)
def test_try_cast_variant_casts_only_compatible_values(spark, kind, fitting, unfitting):
    lines = [f'{{"v":{value}}}' for value in [*fitting, *unfitting, "null"]] + [
        '{"V":1}'
    ]
    actual = evaluate_on_records(
        spark, lines, strict_json.try_cast_variant(col("record")["v"], kind)
    )
    assert actual == [*fitting.values(), *[None] * (len(unfitting) + 2)]


def test_reports_first_validation_error_per_line(spark):
    expected_faults = {
        '{"id":"x","other":1': "malformed",
        '{"id":"x","other":null}': "unknown_field",
        '{"ID":1}': "unknown_field",
        '{"id":"x"}': "bad_value",
        '{"datetime":"2024-01-15"}': "bad_value",
        '{"_batch_id":"7"}': "bad_value",
        '{"id":1,"id":"x"}': "bad_value",
        '{"id":"x","id":1}': None,
        '{"id":null}': None,
        "{}": None,
    }
    conformed_df = conform_lines(
        create_numbered_df(spark, [*expected_faults, "", "   "]), HEADERS
    )
    assert dict(collect_rows(conformed_df, "raw_line", "fault")) == expected_faults


def test_fields_are_matched_by_name_in_any_order(spark):
    record = {
        "_batch_id": TEST_BATCH_ID.upper(),
        "datetime": "2024-01-15T23:30:00-02:00",
        "id": 7.0,
    }
    conformed_df = conform_lines(
        create_numbered_df(spark, [json.dumps(record)]), HEADERS
    )
    expected = (7, utc("2024-01-16T01:30"), None, None, None, TEST_BATCH_ID)
    assert collect_rows(conformed_df, *HEADERS.columns) == [expected]


def reference_parse_header(line):
    """Parse a header line with Python's JSON parser and return (fault, id, total, customer)."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        record = json.loads(
            line, parse_float=Decimal, parse_int=Decimal, parse_constant=reject_constant
        )
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "malformed", None, None, None
    if record.keys() - set(HEADERS.columns):
        return "unknown_field", None, None, None
    sale_id, total, customer = map(record.get, ["id", "total_amount", "customer_id"])
    type_checks = [
        sale_id is None
        or type(sale_id) is Decimal
        and abs(sale_id) < 2**63
        and sale_id % 1 == 0,
        total is None
        or type(total) is Decimal
        and abs(total) < Decimal("99999999999999.99995"),
        customer is None or type(customer) is str,
    ]
    if not all(type_checks):
        return "bad_value", None, None, None
    return (
        None,
        sale_id,
        total and total.quantize(Decimal("0.0001"), ROUND_HALF_UP),
        customer,
    )


def test_fuzzed_lines_match_reference_parser(spark):
    rng, lines = random.Random(1), []
    fuzz_tokens = [
        *'{}[]",:\\ \t-+.e015/é',
        "",
        "null",
        "true",
        '"id":3,',
        "\\u0041",
        "\x00",
    ]
    for _ in range(20_000):
        line = '{"id":120,"total_amount":-10.00005,"customer_id":"a\\"b"}'
        for _ in range(rng.randrange(1, 4)):
            pos = rng.randrange(len(line) + 1)
            line = line[:pos] + rng.choice(fuzz_tokens) + line[pos + rng.randrange(3) :]
        lines.append(line)

    conformed_df = nullify_invalid_records(
        conform_lines(create_numbered_df(spark, lines), HEADERS), HEADERS
    )
    result = collect_rows(
        conformed_df, "raw_line", "fault", "id", "total_amount", "customer_id"
    )
    assert len({fault for _, fault, *_ in result}) == 4
    assert [row for row in result if row[1:] != reference_parse_header(row[0])] == []


def test_concat_json_objects_appends_fields(spark):
    merged_json = strict_json.concat_json_objects(col("raw_line"), lit('{"b":2}'))
    result = collect_rows(
        create_numbered_df(spark, ["{}", '{"a":{}}']), "number", merged_json
    )
    assert result == [(0, '{"b":2}'), (1, '{"a":{},"b":2}')]


def test_conflicting_session_config_raises_settings_error(spark, settings):
    settings({"spark.sql.variant.allowDuplicateKeys": "false"})
    with pytest.raises(SettingsError):
        strict_json.with_parsed_record(create_numbered_df(spark, []), "raw_line")
