"""Tests for scalar SQL expressions, covering edge cases that a plain cast or trim gets wrong."""

import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.functions import dates, documents, lists, numbers, text
from civiclake.functions.quoting import literal
from civiclake.session import create_small_dataframe

NAN = float("nan")
fast_settings = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate_expr(build_expr, values, data_type="string"):
        df = create_small_dataframe(spark, zip(values), f"value {data_type}")
        return [result for (result,) in df.selectExpr(build_expr("value")).collect()]

    return evaluate_expr


@pytest.fixture(scope="module")
def check(apply):
    def check_expr(build_expr, expected, data_type="string"):
        assert apply(build_expr, list(expected), data_type) == list(expected.values())

    return check_expr


def test_literal_escapes_quotes_and_backslashes(spark):
    special_chars = "it's \\n \\' \"\n"
    assert spark.sql(f"SELECT {literal(special_chars)}").first()[0] == special_chars


def test_fold_accents(check):
    check(
        text.fold_accents,
        {
            "São João, Nº 5ª": "Sao Joao, No 5a",
            "Straße Æ œ ø Đ ł ĳ ſ": "Strasse AE oe o D l ij s",
            "Jose\N{COMBINING ACUTE ACCENT}": "Jose",
            "“d’a”\N{NO-BREAK SPACE}\N{EN DASH}\N{EM DASH}": '"d\'a" ---',
            "Ð þ ŀ µ × ½ ™ Жй 森 🌻\t": "Ð þ ŀ µ × ½ ™ Жй 森 🌻\t",
            "": "",
            None: None,
        },
    )


def test_sanitize_trims_first_and_clean_text_trims_last(check):
    check(
        text.sanitize,
        {"\t São  João\n": "SAO  JOAO", "Alvo Jr .": "ALVO JR ", "a_b-c": "A_BC"},
    )
    check(
        text.clean_text,
        {"Alvo Jr .": "ALVO JR", "★ Жук\t森 🌻": "ЖУК\t森", "?": "", None: None},
    )


def test_sanitize_options(check):
    check(
        lambda value: text.sanitize(value, "lower", "replace"),
        {" Pós-Grad X ": "posgrad_x"},
    )
    check(
        lambda value: text.sanitize(value, "keep", symbols="keep"),
        {" Pós-Grad ": "Pos-Grad"},
    )
    check(lambda value: text.clean_text(value, spaces="replace"), {" a b ": "A_B"})


@fast_settings
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x52F), max_size=12),
        min_size=50,
        max_size=50,
    )
)
def test_fold_accents_and_clean_text_are_idempotent(apply, values):
    for build_expr in (text.fold_accents, text.clean_text):
        first_pass = apply(build_expr, values)
        assert apply(build_expr, first_pass) == first_pass


@fast_settings
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x36F), max_size=12),
        min_size=50,
        max_size=50,
    ),
    st.sampled_from(["upper", "lower", "keep"]),
    st.sampled_from(["replace", "keep"]),
    st.sampled_from(["replace", "remove", "keep"]),
)
def test_sql_and_python_name_normalization_match(apply, names, case, spaces, symbols):
    sql_results = apply(
        lambda name: text.sanitize_name(name, case, spaces, symbols), names
    )
    assert sql_results == [
        text.normal_name(name, case, spaces, symbols) for name in names
    ]


def test_normal_name_does_not_collapse_underscores_or_split_camel_case():
    assert text.normal_name("ultimoStatus.siglaUf") == "ultimostatus_siglauf"
    assert text.normal_name(" Situação (%) ") == "situacao____"


def test_round_to_int_rounds_half_to_even(check):
    boundary_cases = {
        2**31 - 1.4: 2**31 - 1,
        2**31 - 0.5: None,
        -(2**31) - 0.5: -(2**31),
    }
    null_cases = {NAN: None, float("-inf"): None, None: None}
    typical_cases = {86.5: 86, 87.5: 88, 86.7: 87, -0.5: 0}
    check(numbers.round_to_int, typical_cases | boundary_cases | null_cases, "double")


def test_integer_parsing(check):
    valid = {
        "007": 7,
        " +57.9 ": 57,
        "-0.9": 0,
        f"{-(2**63)}.5": -(2**63),
        "0" * 30 + "1": 1,
    }
    invalid = ("", "57.", ".5", "1e3", "5 7", "\t57", "57\n", "٥", str(2**63), None)
    check(numbers.parse_integer, valid | dict.fromkeys(invalid))
    check(numbers.parse_digits, {"057": 57, "-57": None, " 57": None, "": None})
    check(numbers.leading_integer, {"007_a1.csv": 7, "a7": None, "9" * 20: None})


def test_number_parsing(check):
    check(
        numbers.parse_number,
        {"1e2": 100.0, " -.5": -0.5, "NaN": None, "1d": None, "n/d": None},
    )
    check(
        numbers.truncate_number, {f"{2**63 - 1}.9": 2**63 - 1, "-1.9": -1, "1e30": None}
    )


def test_pad_identifier_only_restores_dropped_leading_zeros(check):
    padded = {123456789: "00123456789", 1234567890: "01234567890", None: None}
    unchanged = {number: str(number) for number in (0, 12345678, 10**10, 10**11)}
    check(numbers.pad_identifier, padded | unchanged, "bigint")
    check(
        lambda value: numbers.pad_identifier(value, shortest=1),
        {7: "00000000007"},
        "bigint",
    )


def _reference_parse_date(value):
    match = re.match(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?![0-9])", value)
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def test_parse_date_matches_reference_implementation(apply):
    values = [
        f"{year}-{month}-{day}{suffix}"
        for year in (
            "2024",
            "2023",
            "1582",
            "0001",
            "0000",
            "+024",
            " 024",
            "24",
            "20245",
        )
        for month in ("2", "02", "10", "0", "13", "002", " 2")
        for day in ("1", "09", "29", "30", "0", "")
        for suffix in ("", "T00:00", " ", "T", "x", "1")
    ]
    assert apply(dates.parse_date, values) == [
        _reference_parse_date(value) for value in values
    ]


def test_strict_parse_date_raises_on_invalid_date_but_allows_null(apply):
    def parse_strict(value):
        return dates.parse_date(value, strict=True)

    assert apply(parse_strict, ["2023-3-1", None]) == [date(2023, 3, 1), None]
    with pytest.raises(Exception, match="Not a date: 2023-02-30"):
        apply(parse_strict, ["2023-02-30"])


def test_quarter_start_and_date_extraction(check):
    check(dates.quarter_start, {date(2023, 12, 31): date(2023, 10, 1)}, "date")
    check(dates.find_date_text, {"to 2023-13-45T03": "2023-13-45", "2023-3-1": None})


def test_list_formatting_and_splitting(apply, check):
    formatted = apply(lists.print_list, [["a", "b's"], [""], [], None], "array<string>")
    assert formatted == ["['a', 'b's']", "['']", "[]", None]
    check(lists.list_to_text, {"['a', 'b']": "a, b", "[]": "", None: None})
    check(
        lambda value: lists.pieces(value, 2)[1], {"a, b ,c": "b", "a": "", None: None}
    )


def test_keyword_search_is_case_sensitive_and_returns_first_match(check):
    check(
        lambda value: lists.first_containing(lists.pieces(value, 2), "tube"),
        {"tube1, tube2": "tube1", "Tube, a tube": "a tube", "a, b, tube": None},
    )
    check(
        lambda value: lists.first_keyword(value, ["a", "b"]),
        {"ba": "a", "b": "b", "c": None},
    )


def test_is_well_formed_requires_exactly_one_json_value(check):
    valid = ('{"a": [1, {"b": null}]}', " {}\n", "[]", "5", "null", '"text"')
    # Synthetic payloads, deliberately malformed.
    invalid = (
        "",
        " ",
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        "{}, {}",
        "{}]",
        "{'a': 1}",
        None,
    )
    nonstandard = (
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\\x"}',
        '{"a": "\n"}',
        "{a: 1}",
    )
    malformed = dict.fromkeys(
        (*invalid, *nonstandard, '{"a": 1}, {"b": 2}', '{"a": 1}]'), False
    )
    check(documents.is_well_formed, dict.fromkeys(valid, True) | malformed)
    check(
        documents.is_filled_object,
        {body: body == valid[0] for body in valid} | malformed,
    )
