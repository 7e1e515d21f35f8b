from datetime import date

import pytest

from chainframe.functions import amounts, hashes, json_text, scripts, text, times


def evaluate(spark, expression, **params):
    return spark.sql(f"SELECT {expression}", args=params).first()[0]


@pytest.mark.parametrize(
    "expression, expected",
    [
        (amounts.to_satoshis("0.29D"), 29_000_000),
        (amounts.to_satoshis("1e-08"), 1),
        (amounts.to_satoshis("20999999.9769"), 2_099_999_997_690_000),
        (amounts.to_satoshis("100000000"), None),
        (amounts.divide_half_up("5", "2"), 3),
        (amounts.divide_half_up("-5", "2"), -3),
        (amounts.divide_half_up("499999999L", "1000000000L"), 0),
        (amounts.divide_half_up("1", "0"), None),
        (amounts.mean_btc("3", "2"), 0.00000002),
        (amounts.percentage("2", "3"), 66.67),
        (amounts.percentage("1", "32"), 3.13),
        (times.format_epoch_seconds("1710037800"), "2024-03-10 02:30:00"),
        (times.format_epoch_seconds(times.hour_start("-1")), "1969-12-31 23:00:00"),
        (times.utc_day("-1"), date(1969, 12, 31)),
        (times.utc_week("1710115199"), date(2024, 3, 4)),
        (times.utc_week("1710115200"), date(2024, 3, 11)),
        (
            times.format_timestamp("TIMESTAMP_NTZ '2024-03-10 02:30:00.9'"),
            "2024-03-10 02:30:00",
        ),
    ],
    ids=lambda value: str(value)[-24:],
)
def test_amount_and_time_expressions(spark, expression, expected):
    assert evaluate(spark, expression) == expected


def test_decimal_sum_does_not_overflow_64_bits(spark):
    assert (
        spark.range(4).selectExpr(amounts.decimal_sum(str(2**62))).first()[0] == 2**64
    )


@pytest.mark.parametrize(
    "script, expected",
    [
        ('{"addresses": ["A", "B"], "address": "C"}', "A"),
        ('{"addresses": [], "address": "C"}', "C"),
        ('{"addresses": "A", "address": "C"}', "C"),
        ('{"addresses": []}', None),
        ('{"address": 5}', None),
        ('{"inner": {"address": "C"}}', None),
        ('{"address": "C"}}', None),
        ('[{"address": "C"}]', None),
    ],
)
def test_extract_script_address(spark, script, expected):
    assert (
        evaluate(spark, scripts.extract_script_address(":script"), script=script)
        == expected
    )


@pytest.mark.parametrize(
    "json, expected",
    [
        (' {"asm": [1], "type": "a\\u0062"} ', "ab"),
        ('{\n"type": "it\'s"\n}', "it's"),
        ('{"type": ""}', ""),
        ('{"type": null}', None),
        ('{"type": "a", "cut', None),
        ('{"type": "a"} {}', None),
        ('{"type": "raw\tcontrol"}', None),
        ("{'type': 'a'}", None),
        ('[{"type": "a"}]', None),
    ],
)
def test_get_json_field(spark, json, expected):
    assert (
        evaluate(spark, json_text.get_json_field(":json", "type"), json=json)
        == expected
    )


@pytest.mark.parametrize(
    "reply, expected",
    [
        ("```sql\nSELECT 1;\n```", "SELECT 1;"),
        ("```SQL\nSELECT 1```", "SQL\nSELECT 1"),
        ("\N{IDEOGRAPHIC SPACE}\xa0\x1f a \t b\r\n", "a \t b"),
        ("```sql```", ""),
    ],
)
def test_strip_code_fences(spark, reply, expected):
    assert evaluate(spark, text.strip_code_fences(":reply"), reply=reply) == expected


def test_hash_hex_uses_reversed_byte_order(spark):
    hash_bytes = bytes(range(112, 144))
    hash_hex = hash_bytes[::-1].hex()
    assert (
        evaluate(spark, hashes.hash_hex_to_bytes(":shown"), shown=hash_hex.upper())
        == hash_bytes
    )
    assert (
        evaluate(spark, hashes.hash_bytes_to_hex(f"X'{hash_bytes.hex()}'")) == hash_hex
    )
    assert (
        evaluate(spark, hashes.hash_hex_to_bytes(":shown"), shown=hash_hex + "\n")
        is None
    )
