"""Raw JSON lines: classify, parse into typed records, and read JSON-lines files.

Parsing runs in the JVM with Spark's variant type: each line is parsed once,
fields are taken by JSON type, and numbers may arrive quoted ("4.0") or
fractional.  A line counts as a record only when it is exactly one JSON
object: cut-off text, bare words, arrays, ``null``, numbers, or anything
after the closing brace are rejected.  Blank lines are skipped, never
rejected.  Where an object repeats a key, its last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# JSON white space.
_WS = " \t\r\n"
_DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")

# Record kinds a feed line can hold; each is also the ``feed`` value of its lines.
KINDS = ("business", "review", "user")

# End marker appended after each line before parsing (as a JSON string, and
# as the value it decodes to); no record line carries it.
_END_JSON = '"\\u0000end-of-line\\u0000"'
_END_VALUE = "\u0000end-of-line\u0000"


def is_blank(line: Column) -> Column:
    """Empty or JSON white space only."""
    return F.trim(line, F.lit(_WS)) == ""


def parsed_object(line: Column) -> Column:
    """The line as a variant when it is exactly one JSON object, else null.

    The line is parsed as the array ``[line, END]``: the parse succeeds with
    END as the second and last element only when the line holds one complete
    JSON value followed by nothing but white space, so cut-off text, text
    after the value and several values are all refused in the same parse.
    The value must start with ``{`` to be an object.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit("," + _END_JSON + "]")))
    whole = ((F.try_variant_get(wrapped, "$[1]", "string") == _END_VALUE)
             & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
             & F.ltrim(line, F.lit(_WS)).startswith("{"))
    return F.when(F.coalesce(whole, F.lit(False)), F.variant_get(wrapped, "$[0]", "variant"))


def line_status(line: Column, parsed: Column) -> Column:
    """'blank', 'parsed' or 'rejected' for one delivered line."""
    return (F.when(is_blank(line), F.lit("blank"))
            .when(parsed.isNotNull(), F.lit("parsed"))
            .otherwise(F.lit("rejected")))


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def json_string(v: Column, path: str) -> Column:
    """The JSON string value at ``path``; null when missing, null or another type."""
    return F.when(_type_of(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def json_number(v: Column, path: str) -> Column:
    """A JSON number, or a string that reads as a finite decimal number, as a double."""
    kind = _type_of(v, path)
    text = F.try_variant_get(v, path, "string")
    number = (F.when(kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL"),
                     F.try_variant_get(v, path, "double"))
              .when((kind == "STRING") & text.rlike(_DECIMAL_TEXT), text.try_cast("double")))
    return F.when(~F.isnan(number) & (F.abs(number) != float("inf")), number)


def json_int(v: Column, path: str) -> Column:
    """:func:`json_number` truncated toward zero to an int (null when out of range)."""
    return json_number(v, path).try_cast("int")


def json_string_array(v: Column, path: str) -> Column:
    """A JSON array as array<string>: string elements kept, other elements null; non-arrays null."""
    items = F.try_variant_get(v, path, "array<variant>")
    as_text = F.transform(items, lambda x: F.when(F.schema_of_variant(x) == "STRING",
                                                  F.variant_get(x, "$", "string")))
    return F.when(_type_of(v, path).startswith("ARRAY"), as_text)


def json_votes(v: Column, path: str = "$.votes") -> Column:
    """The votes object as struct<funny,useful,cool> of truncated ints; null when not an object."""
    votes = F.struct(json_int(v, f"{path}.funny").alias("funny"),
                     json_int(v, f"{path}.useful").alias("useful"),
                     json_int(v, f"{path}.cool").alias("cool"))
    return F.when(_type_of(v, path).startswith("OBJECT"), votes)


def record_columns(kind: str, v: Column) -> list[Column]:
    """Typed columns of one record kind, in the exported table's column order."""
    if kind == "review":
        return [json_string(v, "$.review_id").alias("review_id"),
                json_string(v, "$.business_id").alias("business_id"),
                json_string(v, "$.user_id").alias("user_id"),
                json_number(v, "$.stars").alias("stars"),
                json_string(v, "$.date").alias("date")]
    if kind == "business":
        return [json_string(v, "$.business_id").alias("business_id"),
                json_string(v, "$.name").alias("name"),
                json_string(v, "$.state").alias("state"),
                json_number(v, "$.stars").alias("stars"),
                json_string_array(v, "$.categories").alias("categories")]
    if kind == "user":
        return [json_string(v, "$.user_id").alias("user_id"),
                json_string(v, "$.name").alias("name"),
                json_votes(v).alias("votes"),
                json_int(v, "$.review_count").alias("review_count"),
                json_number(v, "$.average_stars").alias("average_stars")]
    raise ValueError(f"unknown record kind {kind!r}; expected one of {KINDS}")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``_v`` (the parsed object or null) and ``status`` to a frame with a ``line`` column."""
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return (lines.withColumn("_v", parsed_object(F.col("line")))
            .withColumn("status", line_status(F.col("line"), F.col("_v"))))


def parse_records(lines: DataFrame, kind: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed records of ``kind`` from the object lines of ``lines``; ``keep`` columns ride along."""
    classified = classify_lines(lines).where(F.col("status") == "parsed")
    return classified.select(*keep, *record_columns(kind, F.col("_v")))


def kept_lines(strict: bool = False) -> Column:
    """Filter for object lines; with ``strict`` a rejected line raises instead of dropping out."""
    keep = F.col("status") == "parsed"
    if not strict:
        return keep
    failure = F.raise_error(F.concat(F.lit("unreadable JSON line: "), F.substring("line", 1, 200)))
    return F.when(F.col("status") == "rejected", failure).otherwise(keep)


def read_json_records(spark: SparkSession, path: str, kind: str, strict: bool = False) -> DataFrame:
    """Read a JSON-lines file or folder of ``kind`` records into its typed table.

    Blank lines are ignored.  Unreadable lines are dropped, or with
    ``strict=True`` fail the job.
    """
    lines = spark.read.schema("value string").text(path).withColumnRenamed("value", "line")
    return (classify_lines(lines).where(kept_lines(strict))
            .select(*record_columns(kind, F.col("_v"))))

