"""Tests comparing column functions with plain Python on synthetic edge cases."""

import hashlib
import random
import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import SALT
from tillroll.functions import money
from tillroll.functions.dates import calendar_fields, parse_timestamp
from tillroll.functions.numbers import convert_text
from tillroll.functions.privacy import MissingSaltError, mask, resolve_salt
from tillroll.functions.text import (
    WHITE_SPACE,
    standard_category,
    standard_label,
    standard_product_name,
)
from tillroll.schemas import AMOUNT, INTEGER


def assert_function_outputs(spark, column_fn, cases: dict) -> None:
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(df.select("text", column_fn(F.col("text"))).collect()) == cases


def random_texts() -> set[str]:
    alphabets = [
        "aAbB 1",
        "aAzZ  -_'.&9",
        "aAéÉßǆǅﬁŉİıяЯ中झ😀\x00\x01 \t\n\xa0\N{EM SPACE}-_'9",
    ]
    rng = random.Random(0)
    return {
        "".join(rng.choices(alphabet, k=rng.randrange(9)))
        for alphabet in alphabets
        for _ in range(3000)
    }


def test_labels_are_stripped_and_title_cased(spark):
    explicit_cases = {
        "UPI": "Upi",
        "net-banking": "Net-Banking",
        "o'neil": "O'Neil",
        "9b": "9B",
        None: None,
    }
    sigma_texts = [
        "ΟΔΟΣ ΣΟΣ",
        "ΑΣ.Α",
        "ΑΣ.",
        "ΑΣ-Α",
        "Σ.Α",
        "ΑΣ'’Α",
        "ΑΣ. Α",
        "ας.α",
        "Α.Σ",
        "x\x01x Σ",
    ]
    cases = {
        text: text.strip(WHITE_SPACE).title()
        for text in {*random_texts(), *sigma_texts}
    }
    assert_function_outputs(spark, standard_label, cases | explicit_cases)


def test_product_names_are_stripped_only_before_collapsing_separators(spark):
    explicit_cases = {
        "-tv_": " Tv ",
        "BUNK_bed-deluxe": "Bunk Bed Deluxe",
        "men's": "Men'S",
        None: None,
    }
    cases = {
        text: re.sub(
            f"[-_{WHITE_SPACE}]+", " ", text.strip(WHITE_SPACE).lower()
        ).title()
        for text in {*random_texts(), "Long " * 20_000 + "Name", "long-" * 20_000}
    }
    assert_function_outputs(spark, standard_product_name, cases | explicit_cases)


def test_categories_map_to_alias_or_fall_back_to_uppercase(spark):
    cases = {
        "Elec": "Electronics",
        "Electronics": "Electronics",
        "\t clothing\xa0": "Clothing",
        "home": "Home Appliances",
        "home  appliances": "HOME  APPLIANCES",
        "home & garden": "HOME & GARDEN",
        "straße": "STRASSE",
        " ": "",
        None: None,
    }
    assert_function_outputs(spark, standard_category, cases)
    custom_aliases = {"TOY": "Toys"}
    assert_function_outputs(
        spark,
        lambda text: standard_category(text, custom_aliases),
        {"toy": "Toys", "Toys": "TOYS"},
    )


def test_parse_timestamp_requires_exact_format_and_valid_date(spark):
    valid = {
        "01/06/2026": datetime(2026, 6, 1),
        "2026-06-01": datetime(2026, 6, 1),
        "06-01-2026": datetime(2026, 6, 1),
        "29/02/2020": datetime(2020, 2, 29),
        "0001-01-01": datetime(1, 1, 1),
        "1582-10-10": datetime(1582, 10, 10),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
    }
    invalid = [
        *(
            "31/02/2021",
            "29/02/2100",
            "13-01-2021",
            "0000-01-01",
            "01/01/0000",
            "2021-00-10",
        ),
        *(
            "2021-01-01 24:00:00",
            "2021-01-01 23:59:60",
            "2021-01-01 10:60:00",
            "2021-01-01 10:00",
        ),
        *(
            "1/6/2021",
            "2021-06-01T00:00:00",
            " 2021-06-01",
            "2021-06-01\n",
            "२०२१-06-01",
            "2021",
        ),
        *("", "now", None),
    ]
    assert_function_outputs(spark, parse_timestamp, valid | dict.fromkeys(invalid))


def test_custom_date_formats_are_tried_in_order(spark):
    formats = ["dd.MM.yyyy HH:mm", "MM/dd/yyyy", "dd/MM/yyyy", "yyyyMMdd"]
    cases = {
        "02.03.2021 04:05": datetime(2021, 3, 2, 4, 5),
        "02x03x2021 04:05": None,
        "02/03/2021": datetime(2021, 2, 3),
        "22/03/2021": datetime(2021, 3, 22),
        "20210302": datetime(2021, 3, 2),
    }
    assert_function_outputs(spark, lambda text: parse_timestamp(text, formats), cases)
    with pytest.raises(ValueError, match="needs yyyy"):
        parse_timestamp(F.col("text"), ["MM/yy"])


def test_calendar_fields_use_calendar_year_and_iso_week(spark):
    def build_calendar_struct(text):
        return F.struct(*calendar_fields(parse_timestamp(text)).values())

    cases = {
        "2021-01-01": (2021, 1, 53, "Friday"),
        "2024-12-30": (2024, 12, 1, "Monday"),
    }
    assert_function_outputs(
        spark, build_calendar_struct, cases | {"": (None, None, None, None)}
    )


def test_integer_parsing_accepts_only_signed_ascii_digits_in_range(spark):
    valid = {
        "+007": 7,
        " \t12\r\n": 12,
        "\v-3\f": -3,
        str(-(2**63)): -(2**63),
        "0" * 40 + "1": 1,
    }
    invalid = [
        "7.0",
        "1e2",
        "1 2",
        "२",
        "\xa01",
        "\x011",
        "1L",
        "-",
        "",
        str(2**63),
        None,
    ]
    assert_function_outputs(
        spark, lambda text: convert_text(text, INTEGER), valid | dict.fromkeys(invalid)
    )


def test_amount_parsing_rounds_half_away_from_zero_and_rejects_overflow(spark):
    valid = {
        ".5": "0.5",
        "5.": "5",
        " 4.5e2\t": "450",
        "+1E-2": "0.01",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0.00004" + "9" * 60: "0",
        "9999999999.99994": "9999999999.9999",
        "0" * 50 + "1.5": "1.5",
        "1" + "0" * 50 + "e-50": "1",
        "0e999": "0",
        "1e-999999999": "0",
    }
    invalid = [
        "9999999999.99995",
        "1e10",
        "1e999999999999",
        "1,299.00",
        "NaN",
        "1d",
        ".",
        "e5",
        "",
    ]
    cases = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_function_outputs(spark, lambda text: convert_text(text, AMOUNT), cases)


def test_division_rounds_half_to_even_only_on_exact_ties(spark):
    cases = {
        "0.75": Decimal("0.12"),
        "0.81": Decimal("0.14"),
        "0.7501": Decimal("0.13"),
    }
    assert_function_outputs(
        spark,
        lambda text: money.safe_divide_rounded(text.cast(AMOUNT), F.lit(6)),
        cases,
    )


def test_mask_hashes_values_without_normalizing(spark):
    cases = {
        text: hashlib.sha256(f"{text}_{SALT}".encode()).hexdigest()[:16]
        for text in ("", " a", "A", "007", "Zoë😀")
    }
    explicit_cases = {"a@example.com": "cfb3b5b5f2faabd5", None: "MASKED_NULL"}
    assert_function_outputs(
        spark, lambda text: mask(text, SALT), cases | explicit_cases
    )


def test_salt_is_resolved_from_argument_or_environment(monkeypatch):
    assert (resolve_salt("given"), resolve_salt()) == ("given", SALT)
    monkeypatch.setenv("PII_SALT", "")
    with pytest.raises(MissingSaltError):
        resolve_salt()
