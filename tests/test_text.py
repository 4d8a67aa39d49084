"""Float rendering and field quoting against independent Python renderings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ratingscope.functions import always_quoted, csv_field, float32_text, iso_day, year_of


def shortest(x: float) -> str:
    """Shortest round-trip digits of the float32, laid out without an exponent."""
    sci = np.format_float_scientific(np.float32(x), unique=True, trim="-")
    mantissa, exponent = sci.split("e")
    sign = "-" if mantissa.startswith("-") else ""
    digits = mantissa.lstrip("-").replace(".", "").rstrip("0") or "0"
    point = int(exponent) + 1
    if digits == "0":
        return sign + "0.0"
    if point <= 0:
        return f"{sign}0.{'0' * -point}{digits}"
    if point >= len(digits):
        return f"{sign}{digits}{'0' * (point - len(digits))}.0"
    return f"{sign}{digits[:point]}.{digits[point:]}"


def test_float32_text_matches_shortest_round_trip(spark):
    rng = np.random.default_rng(5)
    values = [13 / 3, 4.0, 2.75, 0.0, -1.5, 1e-4, 3.3333e-5, 12345678.0, 1.5e9, -2.5e-7, 0.001, 9999999.0]
    values += list(rng.integers(-4, 25, 300) / rng.integers(1, 400, 300))
    values += list(rng.uniform(-1e9, 1e9, 50)) + list(rng.uniform(-1e-6, 1e-6, 50))
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [(r.x, r.s) for r in df.select("x", float32_text(F.col("x")).alias("s")).collect()]
    for x, s in got:
        assert s == shortest(x), (x, s)
        assert "E" not in s and "." in s
        assert np.float32(float(s)) == np.float32(x)


def test_quoting(spark):
    df = spark.createDataFrame([("plain",), ("a,b",), ('say "hi"',), ("line\nbreak",), ("",)], "s string")
    got = [(r.q, r.a) for r in df.select(csv_field(F.col("s")).alias("q"), always_quoted(F.col("s")).alias("a")).collect()]
    assert got == [("plain", '"plain"'), ('"a,b"', '"a,b"'), ('"say ""hi"""', '"say ""hi"""'),
                   ('"line\nbreak"', '"line\nbreak"'), ("", '""')]


def test_year_and_iso_day(spark):
    df = spark.createDataFrame([("2013-04-04",), ("04/04/2013",), (" 2013-04-04",), ("13",), (None,),
                                ("2013-02-30",), ("2012-02-29",), ("2013-04-04 10:22:07",)], "d string")
    got = [(r.y, r.day) for r in df.select(year_of(F.col("d")).alias("y"), iso_day(F.col("d")).alias("day")).collect()]
    assert [g[0] for g in got] == ["2013", "04/0", " 201", None, None, "2013", "2012", "2013"]
    assert [g[1] is not None for g in got] == [True, False, False, False, False, False, True, False]
