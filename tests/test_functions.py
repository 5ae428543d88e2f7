"""Test column expressions against known examples and plain Python implementations. Invalid values are synthetic."""

import calendar
from datetime import date, datetime, timedelta
from decimal import Decimal
from fnmatch import fnmatchcase
from itertools import product
from textwrap import wrap

import pytest
from pyspark.sql.functions import array, count_distinct, inline, lit

from tests.support import collect_sorted_rows, settings
from tradeloom.functions import (
    columns,
    conversion,
    dates,
    guids,
    numbers,
    patterns,
    text,
)
from tradeloom.functions.xml import extract_xml_fields
from tradeloom.sources.literals import create_literal_df


@pytest.fixture
def check(spark):
    """Assert that an expression over the column ``x`` maps each key of ``cases`` to its value."""

    def assert_cases(data_type, expression, cases):
        input_df = create_literal_df(spark, enumerate(cases), f"n int, x {data_type}")
        actual = [
            value
            for _, value in input_df.select("n", expression).orderBy("n").collect()
        ]
        assert dict(zip(cases, actual, strict=True)) == cases

    return assert_cases


def test_case_folding_and_blank_to_null(check):
    check(
        "string",
        text.fold("x"),
        {"ÉCLAIR  ": "éclair", " A": " a", "a\t": "a\t", "": "", None: None},
    )
    check(
        "string",
        text.blank_to_null("x"),
        {" a ": "a", "  ": None, "": None, None: None},
    )


def test_lengths_and_code_points(check):
    check("string", text.text_length("x"), {" 🛒 ": 2, "": 0, None: None})
    check("string", text.utf16_byte_length("x"), {"a🛒 ": 8, "": 0})
    check("string", text.first_code_point("x"), {"Ha": 72, "🛒": 0x1F6D2, "": None})
    check(
        "int",
        text.from_code_point("x"),
        {90: "Z", 0x17D: "Ž", 0x1F6D2: "🛒", None: None},
    )


def test_substring_splice_and_right_align(check):
    check("string", text.cut("x", 3, 2), {"market": "rk", "ab": ""})
    check("string", text.cut("x", 0, 3), {"market": "ma"})
    check("string", text.cut("x", -5, 3), {"market": ""})
    check(
        "string",
        text.splice("x", 4, 4, "**"),
        {"123456789": "123**89", "1234": "123**", "123": None},
    )
    check("string", text.splice("x", 0, 1, "*"), {"123": None})
    check("int", text.right_align("x", 4), {185: " 185", -1850: "****", None: None})


@pytest.mark.parametrize("delimiter", ["[]", "]", '"', "}"])
def test_quote_name_round_trips(check, delimiter):
    names = ["plain", 'a]b"c}', "]]", '"', ""]
    check(
        "string",
        text.unquote_name(text.quote_name("x", delimiter), delimiter),
        {name: name for name in names},
    )


def test_quote_name_validates_length_and_delimiter(check):
    check(
        "string",
        text.quote_name("x"),
        {"a]b": "[a]]b]", "n" * 128: f"[{'n' * 128}]", "n" * 129: None},
    )
    with pytest.raises(ValueError, match="cannot quote"):
        text.quote_name("x", "|")


def test_soundex_code_and_similarity(check):
    reference_codes = {
        "Robert": "R163",
        "Rupert": "R163",
        "Ashcraft": "A261",
        "Tymczak": "T522",
        "Pfister": "P236",
    }
    check(
        "string",
        text.soundex_code("x"),
        reference_codes | {"7 o'Hara-é": "O600", "दुकान 24": None, None: None},
    )
    check(
        "string",
        text.soundex_similarity("x", lit("R163")),
        {"R163": 4, "R150": 2, "A261": 1, None: None},
    )


@pytest.mark.parametrize(
    "pattern",
    ["a%", "%a_", "_", "%", "", "[a-b]%", "%[^a]", "a.%", "%[0-9][^a-z]%", "[.1]_"],
)
def test_like_patterns_match_fnmatch(check, pattern):
    glob = pattern.replace("%", "*").replace("_", "?").replace("[^", "[!")
    inputs = [
        "".join(chars)
        for length in range(4)
        for chars in product("Ab1.\n🛒 ", repeat=length)
    ]
    check(
        "string",
        patterns.matches("x", pattern),
        {value: fnmatchcase(value.lower().rstrip(" "), glob) for value in inputs},
    )


def test_non_wildcard_characters_match_literally(check):
    check("string", patterns.matches("x", "100[%]"), {"100%": True, "1000": False})
    check("string", patterns.matches("x", r"(a|b)\[+"), {r"(a|b)\[+": True, "a": False})
    check("string", patterns.matches("x", "[z-a]"), {"m": False, "z": False})


def test_pattern_index_counts_code_points(check):
    check(
        "string",
        patterns.pattern_index("%mart%", "x"),
        {"🛒İ MART mart": 4, "mar": 0, None: None},
    )
    check("string", patterns.pattern_index("[0-9]", "x"), {"a\n24": 3})


def test_integer_arithmetic_and_truncation(check):
    check(
        "bigint",
        numbers.int_div("x", 12),
        {25: 2, -25: -2, 2**62 + 8: (2**62 + 8) // 12},
    )
    check("bigint", numbers.floor_div("x", 12), {25: 2, -25: -3, -24: -2})
    check("bigint", numbers.truncated_percent_of("x", 15), {77: 11, -77: -11})
    check("int", numbers.simple_interest("x", 8, 5), {10000: 4000})
    truncation_cases = {
        Decimal("12.345"): Decimal("12.34"),
        Decimal("-12.349"): Decimal("-12.34"),
    }
    check("decimal(9,3)", numbers.truncate("x", 2), truncation_cases)


def test_choose_and_deduplicate_entries(spark, check):
    check(
        "int",
        columns.choose("x", ["a", "b"]),
        {0: None, 1: "a", 2: "b", 3: None, None: None},
    )
    entries = [
        {"k": "a", "v": None},
        None,
        {"k": None, "v": 2},
        {"k": "a", "v": 3},
        {"k": "b", "v": 4},
    ]
    entries_df = create_literal_df(
        spark, [(entries,)], "x array<struct<k string, v int>>"
    )
    deduplicated = columns.deduplicate_entries("x", lambda entry: entry.k)
    assert collect_sorted_rows(entries_df.select(inline(deduplicated))) == [
        ("a", None),
        ("b", 4),
    ]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia"])
def test_calendar_fields_for_every_day_of_eight_years(spark, check, zone):
    days = [date(2010, 1, 1) + timedelta(days=offset) for offset in range(8 * 365)]
    sunday_calendar = calendar.Calendar(calendar.SUNDAY)

    def week_of_month(day):
        return next(
            n
            for n, week in enumerate(
                sunday_calendar.monthdatescalendar(day.year, day.month), 1
            )
            if day in week
        )

    def week_of_year(day):
        return int(f"{day:%U}") + (date(day.year, 1, 1).isoweekday() != 7)

    with settings(spark, {"spark.sql.session.timeZone": zone}):
        check(
            "date",
            dates.week_start("x"),
            {day: day - timedelta(days=day.isoweekday() % 7) for day in days},
        )
        check(
            "date",
            dates.week_number("x", "month"),
            {day: week_of_month(day) for day in days},
        )
        check(
            "date",
            dates.week_number("x", "year"),
            {day: week_of_year(day) for day in days},
        )
        check(
            "date",
            dates.long_date("x", "en-US"),
            {day: f"{day:%A, %B} {day.day}, {day.year}" for day in days},
        )


def test_fiscal_years_month_ends_and_date_boundaries(check):
    check(
        "date",
        dates.fiscal_year_label("x"),
        {date(2022, 3, 2): "2021-2022", date(2022, 4, 1): "2022-2023"},
    )
    check("date", dates.month_end("x", -6), {date(2020, 8, 31): date(2020, 2, 29)})
    for unit in ("year", "month", "day"):
        check(
            "date",
            dates.count_date_boundaries(unit, "x", lit(date(2020, 1, 1))),
            {date(2019, 12, 31): 1},
        )


def test_age_in_years_months_and_days(check):
    expected_ages = {
        date(2000, 3, 1): [19, 0, 0],
        date(2000, 3, 2): [18, 11, 27],
        date(2000, 2, 29): [19, 0, 1],
        date(2019, 3, 2): [None, None, None],
    }
    check("date", array(*dates.age("x", lit(date(2019, 3, 1)))), expected_ages)


def test_format_long_date_in_other_locales(check):
    expected_by_locale = {
        "nb-NO": "lørdag 10. desember 1994",
        "de-DE": "Samstag, 10. Dezember 1994",
    }
    for locale, expected in expected_by_locale.items():
        check(
            "date",
            dates.long_date("x", locale),
            {date(1994, 12, 10): expected, None: None},
        )
    with pytest.raises(ValueError, match="unknown culture"):
        dates.long_date("x", "xx")


def test_round_time_uses_wall_clock_time(spark, check):
    cases = {
        datetime(2019, 3, 10, 1, 59, 30): datetime(2019, 3, 10, 2, 0),
        datetime(2019, 3, 10, 2, 30, 29, 999_999): datetime(2019, 3, 10, 2, 30),
        datetime(1960, 12, 31, 23, 59, 45): datetime(1961, 1, 1),
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        check("timestamp_ntz", dates.round_time("x", timedelta(minutes=1)), cases)
    with pytest.raises(ValueError, match="divide a minute"):
        dates.round_time("x", timedelta(seconds=7))


def test_utc_offset_follows_daylight_saving(check):
    offsets = {datetime(2019, 1, 1): -210, datetime(2019, 7, 1): -150, None: None}
    check("timestamp_ntz", dates.utc_offset_minutes("x", "America/St_Johns"), offsets)


def test_parses_integers_and_decimals(check):
    check(
        "string",
        conversion.try_int("x"),
        {"+007": 7, "": 0, "2147483648": None, "1.0": None, "5\n": None},
    )
    decimal_cases = {
        "-1.5": Decimal("-1.5"),
        "999": Decimal(999),
        "1000": None,
        "1.005": None,
        "1.": None,
        "": None,
    }
    check("string", conversion.try_decimal("x", 5, 2), decimal_cases)


def test_parses_dates_and_timestamps(check):
    day = date(2019, 1, 2)
    date_cases = {
        "2019-01-02": day,
        "20190102": day,
        "1/02/2019": day,
        "2019-1-2": None,
        "2/29/2019": None,
        "2019": None,
    }
    check("string", conversion.try_date("x", *conversion.DateFormat), date_cases)
    timestamp_cases = {
        "2019-01-02T03:04:05.1234567": datetime(2019, 1, 2, 3, 4, 5, 123_456),
        "2019-01-02T03:04:05Z": None,
    }
    check(
        "string",
        conversion.try_timestamp("x", separator="T", fraction=True),
        timestamp_cases,
    )


def test_parses_compact_times(check):
    def parse_hhmmss(digits):
        try:
            return datetime.strptime(
                ":".join(wrap(digits.zfill(6), 2)), "%H:%M:%S"
            ) - datetime(1900, 1, 1)
        except ValueError:
            return None

    inputs = [
        "".join(digits)
        for length in range(1, 7)
        for digits in product("02369", repeat=length)
    ]
    edge_cases = {
        "": None,
        "0000000": None,
        "240000": None,
        "-1": None,
        "235959": timedelta(days=1, seconds=-1),
    }
    check(
        "string",
        conversion.try_compact_time("x"),
        {digits: parse_hhmmss(digits) for digits in inputs} | edge_cases,
    )


def test_deterministic_guids_are_valid_and_unique(spark):
    guids_df = spark.range(5000).select(
        guids.normalize_guid(guids.deterministic_guid(lit("t"), "id")).alias("guid")
    )
    assert guids_df.agg(count_distinct("guid")).first()[0] == 5000


def test_extract_xml_fields(check):
    document = '<?xml version="1.0"?>\n<E k="1"><A> a &amp;\n<![CDATA[<b>]]> &#233; </A><T><S x="1"/><C>c</C></T></E>'
    valid_cases = {
        document: ("a &\n<b> é", "c"),
        "<E/>": (None, None),
        "<E><A/><A>b</A></E>": (None, None),
        "<E><A>a</A><A>b</A></E>": ("a", None),
        "<E><Z><A>a</A></Z><a>a</a></E>": (None, None),
        "<E><T/><T><C>c</C></T></E>": (None, "c"),
        "<!-- c --><E>t<A k='1'>a<!-- d -->b<i>c</i></A></E>\n": ("abc", None),
    }
    truncated = [document[:length] for length in range(len(document))]
    invalid = [
        None,
        "<E/><E/>",
        "<E/>x",
        "x<E/>",
        "<Z/>",
        "<e/>",
        "<E>&no;</E>",
        "<E>a & b</E>",
        "<E><A></B></E>",
    ]
    xxe_payload = '<!DOCTYPE E [<!ENTITY x SYSTEM "file:///made-up">]><E><A>&x;</A></E>'
    fields = extract_xml_fields("x", "E", {"a": "A", "c": "T/C"})
    check(
        "string",
        fields,
        valid_cases | dict.fromkeys([*truncated, *invalid, xxe_payload]),
    )
