"""Feed parsing, quarantine and merges against a plain-Python reading of the lines."""

from __future__ import annotations

import json
import math
import re

import duckdb
import pytest
from ratingscope.plans import batch
from ratingscope.sources.tables import read_table
from tests.helpers import rows

DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


def number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str) and DECIMAL.fullmatch(v):
        x = float(v)
    else:
        return None
    return x if math.isfinite(x) else None


def text(v):
    return v if isinstance(v, str) else None


def whole(v):
    x = number(v)
    return None if x is None or not -2**31 <= int(x) < 2**31 else int(x)


def status(line: str) -> str:
    if re.fullmatch(r"[ \t\r\n]*", line):
        return "blank"
    try:
        return "parsed" if isinstance(json.loads(line), dict) else "rejected"
    except ValueError:
        return "rejected"


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def lines(folder):
    return duckdb.sql(f"SELECT line_id, feed, line FROM '{folder}/feed_lines.parquet'").fetchall()


def expected(lines, kind):
    out = []
    for line_id, fd, line in lines:
        if fd != kind or status(line) != "parsed":
            continue
        o = json.loads(line)
        if kind == "review":
            out.append((line_id, text(o.get("review_id")), text(o.get("business_id")), text(o.get("user_id")),
                        number(o.get("stars")), text(o.get("date"))))
        elif kind == "business":
            c = o.get("categories")
            cats = tuple(x if isinstance(x, str) else None for x in c) if isinstance(c, list) else None
            out.append((line_id, text(o.get("business_id")), text(o.get("name")), text(o.get("state")),
                        number(o.get("stars")), cats))
        else:
            v = o.get("votes")
            votes = (whole(v.get("funny")), whole(v.get("useful")), whole(v.get("cool"))) if isinstance(v, dict) else None
            out.append((line_id, text(o.get("user_id")), text(o.get("name")), votes, whole(o.get("review_count")),
                        number(o.get("average_stars"))))
    return sorted(out, key=repr)


def test_text_after_object_and_non_objects_are_rejected(spark):
    # Made-up delivered lines covering each kind of unreadable text.
    samples = ['{"a":1} trailing', '{"a":1}{"b":2}', "[1,2,3]", "null", "42", '"s"', "{broken",
               '{"a":"}"}', '  {"a":[1,{"b":2}]}  ', "   ", ""]
    df = spark.createDataFrame([(i, "review", None, s) for i, s in enumerate(samples)],
                               "line_id long, feed string, received_at timestamp, line string")
    from ratingscope.sources.jsonlines import classify_lines
    got = [r.status for r in classify_lines(df).orderBy("line_id").collect()]
    assert got == ["rejected"] * 7 + ["parsed", "parsed", "blank", "blank"]


def test_ingest_counts_add_up_and_strict_mode_fails(spark, folder, scratch):
    fl = read_table(spark, folder, "feed_lines")
    counts = batch.feed_ingest_batch(spark, fl, f"{scratch}/ingest").collect()
    for c in counts:
        assert c.lines == c.blank + c.rejected + c.parsed
    assert sum(c.lines for c in counts) == fl.count()
    with pytest.raises(Exception):
        batch.feed_ingest_batch(spark, fl, f"{scratch}/strict", strict=True)
    assert not any(p.name in ("review", "business", "user", "quarantine") for p in _children(f"{scratch}/strict"))


def _children(path):
    import pathlib
    p = pathlib.Path(path)
    return list(p.iterdir()) if p.exists() else []
