import math
import re
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, struct

from tripstar.functions import points, times
from tripstar.functions.text import fold_name

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate(spark, column_fn, values, data_type=pa.string()):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


def test_parse_point_extracts_first_match_as_strings(spark):
    invalid_points = [
        "POINT(1 2)",
        "point (1 2)",
        "POINT (+1 2)",
        "POINT (1e-3 2)",
        "POINT (1 2 3)",
        "",
    ]
    cases = {
        "POINT (1.50 -2)": ["1.50", "-2"],
        "SRID=4326;POINT (1 2) x": ["1", "2"],
        "MULTIPOINT (1 2)": ["1", "2"],
        "POINT (1,2) POINT (3 4) POINT (5 6)": ["3", "4"],
        "POINT (1.2.3 -)": ["1.2.3", "-"],
        "POINT (\u0661.\uff15 \U0001d7d8)": ["\u0661.\uff15", "\U0001d7d8"],
        **dict.fromkeys([*invalid_points, "POINT (\u00b2 2)", None], [None, None]),
    }
    parsed = evaluate(spark, lambda text: array(*points.parse_point(text)), list(cases))
    assert dict(zip(cases, parsed)) == cases


def test_parse_timestamp_is_strict_and_ignores_time_zones(spark):
    invalid_timestamps = [
        *[
            "2021-02-30",
            "0000-01-01",
            "2021-3-4",
            "2021",
            "03/04/2021 01:02",
            "2021-03-04 01",
        ],
        *[
            "2021-03-04 24:00",
            "2021-03-04 01:02:60",
            "2021-03-04 01:02Z",
            "2021-03-04Z",
        ],
        *[
            "2021-03-04 01:02:03.",
            "2021-03-04 01:02:03.1234567",
            "2021-03-04 01:02:03+0200",
        ],
        *["\t2021-03-04", "2021-03-04\n", "2021-03-04  01:02", "now", "", None],
    ]
    cases = {
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
        "  2021-03-04 ": datetime(2021, 3, 4),
        "2021-03-04T01:02": datetime(2021, 3, 4, 1, 2),
        "2021-03-04 01:02:03.25Z": datetime(2021, 3, 4, 1, 2, 3, 250000),
        "2021-03-04 01:02:03+19:00": datetime(2021, 3, 4, 1, 2, 3),
        **dict.fromkeys(invalid_timestamps),
    }
    assert (
        dict(zip(cases, evaluate(spark, times.parse_timestamp, list(cases)))) == cases
    )


@few_examples
@given(st.lists(st.datetimes(), min_size=30, max_size=60))
def test_parse_and_format_timestamp_round_trip(spark, timestamps):
    texts = [timestamp.isoformat(" ") for timestamp in timestamps]
    round_tripped = evaluate(
        spark, lambda text: times.format_timestamp(times.parse_timestamp(text)), texts
    )
    assert round_tripped == texts


def test_to_iso_converts_only_values_matching_format(spark):
    non_matching = [
        "31/02/2021 01:02",
        "14/03/2021 02:30 pm",
        "2021-03-04",
        '"',
        "",
        None,
    ]
    texts = ["14/03/2021 02:30", *non_matching]
    converted = evaluate(
        spark, lambda text: times.to_iso(text, "dd/MM/yyyy HH:mm"), texts
    )
    assert converted == ["2021-03-14 02:30:00", *non_matching]


def test_floor_to_minutes_requires_divisor_of_60(spark):
    with pytest.raises(ValueError):
        times.floor_to_minutes(col("time"), 45)


decimal_strings = st.from_regex(
    r"-?0{0,2}(0|1|21|89|90|179|180|181)(\.(0|00|29|999)?0{0,30}[0-9]{0,2})?",
    fullmatch=True,
)


@few_examples
@given(st.lists(decimal_strings, min_size=60, max_size=100))
def test_coordinate_functions_use_exact_decimal_values(spark, texts):
    def build_coordinate_struct(text):
        return struct(
            points.is_valid_point(text, lit("0")).alias("longitude"),
            points.is_valid_point(lit("0"), text).alias("latitude"),
            points.grid_cell(text).alias("cell"),
            points.canonical_decimal(text).alias("canonical"),
        )

    canonical_by_value = {}
    for text, actual in zip(texts, evaluate(spark, build_coordinate_struct, texts)):
        is_decimal = bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text))
        value = Fraction(Decimal(text))
        assert actual["longitude"] == (is_decimal and abs(value) <= 180)
        assert actual["latitude"] == (is_decimal and abs(value) <= 90)
        if is_decimal:
            assert actual["cell"] == math.floor(value * 100)
            assert Fraction(actual["canonical"]) == value
            assert (
                canonical_by_value.setdefault(value, actual["canonical"])
                == actual["canonical"]
            )


def test_great_circle_distances(spark):
    def compute_distance_km(pair):
        return points.great_circle_km(*(pair[index] for index in range(4)))

    pairs = [
        [5.5, 45.1, 5.5, 45.1],
        [0, 0, 180, 0],
        [179.5, 0, -179.5, 0],
        [0, 0, None, 0],
    ]
    same_point_km, antipodal_km, antimeridian_km, null_input_km = evaluate(
        spark, compute_distance_km, pairs, pa.list_(pa.float64())
    )
    assert (same_point_km, null_input_km) == (0, None)
    assert antipodal_km == pytest.approx(math.pi * 6371)
    assert antimeridian_km == pytest.approx(math.pi * 6371 / 180)


csv_records = st.lists(
    st.tuples(st.text(' ,"\\a', max_size=5), st.booleans()), min_size=1, max_size=6
)


def test_fold_name_normalises_case_outer_spaces_and_unicode_form(spark):
    names = [" CAF\u00c9 ", "Cafe\u0301", "cafe", "a  b\t", None]
    assert evaluate(spark, fold_name, names) == [
        "caf\u00e9",
        "caf\u00e9",
        "cafe",
        "a  b\t",
        None,
    ]
