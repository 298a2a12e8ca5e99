import hashlib
import hmac
import unicodedata

from pyspark.sql import functions as F

from armazem.functions.text import fold_name, repair_cep
from armazem.functions.times import (
    compact_text,
    truncate_to_hour,
    iso_text,
    build_period_filters,
)
from armazem.governance.masking import hmac_sha256, mask_phone
from tests.support import create_df


def apply_column_function(spark, function, values, data_type="string"):
    df = create_df(
        spark, {"position": "int", "value": data_type}, enumerate(values)
    ).orderBy("position")
    return [result for (result,) in df.select(function(F.col("value"))).collect()]


def test_repair_cep_fixes_only_unambiguous_codes(spark):
    codes = [
        "01234-000",
        "1234000",
        "1234-000",
        "123400",
        "012340000",
        " 1234000",
        "1234000\n",
        "١" * 8,
        None,
    ]
    assert (
        apply_column_function(spark, repair_cep, codes) == ["01234000"] * 3 + [None] * 6
    )


def test_fold_name_matches_nfd_accent_stripping(spark):
    names = [" SÃO Brás ", "São", "Ångström", "Nguyễn", "ø ß", "Ά", "\tx"]
    decomposed = [unicodedata.normalize("NFD", name) for name in names]
    expected = [
        "".join(c for c in name if not unicodedata.combining(c)).strip(" ").lower()
        for name in decomposed
    ]
    assert apply_column_function(spark, fold_name, names) == expected


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    timestamps = ["2025-03-09T02:30:00.000000", "2025-03-09T02:30:00.120000"]
    assert (
        apply_column_function(spark, iso_text, timestamps, "timestamp_ntz")
        == timestamps
    )
    assert (
        apply_column_function(spark, compact_text, timestamps, "timestamp_ntz")
        == ["20250309_023000"] * 2
    )
    assert (
        apply_column_function(
            spark,
            lambda ts: compact_text(truncate_to_hour(ts)),
            timestamps,
            "timestamp_ntz",
        )
        == ["20250309_020000"] * 2
    )


def test_each_timestamp_matches_exactly_one_period(spark):
    timestamps = ["2025-01-31T23:59:59.999999", "2025-02-01", "2025-03-01"]
    boundaries = ["2025-03-01", "2025-02-01"]
    matches = apply_column_function(
        spark,
        lambda ts: F.array(*build_period_filters(ts, boundaries)),
        timestamps,
        "timestamp_ntz",
    )
    assert matches == [[True, False, False], [False, True, False], [False, False, True]]


def test_short_phone_numbers_are_fully_masked(spark):
    phones = ["(1) 23456", "12345", "1234", "", None]
    assert apply_column_function(spark, mask_phone, phones) == [
        "*****3456",
        "*2345",
        "****",
        "",
        None,
    ]


def test_hmac_sha256_matches_standard_library(spark):
    # Both are dummy keys; the second exceeds the SHA-256 block size.
    for key in ("short", "long" * 20):
        expected = hmac.new(
            key.encode(), "zé@x.test".encode(), hashlib.sha256
        ).hexdigest()
        assert apply_column_function(
            spark, lambda text: hmac_sha256(text, key), ["zé@x.test", None]
        ) == [expected, None]
