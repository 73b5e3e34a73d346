"""Typed ingest of raw CSV transaction exports, with a quarantine for bad lines.

The input holds one row per physical line (file_name, line_no, line). Line 1
of each file is its header of double-quoted column names; files differ in
their columns (some lack Time, some put Amount first), so every data line is
read by its own file's header. Parsing stays in the JVM: Spark's CSV parser
(``from_csv``, all fields as strings under a declared schema) splits fields on
commas outside quotes and strips the quotes, a quote-blind comma count
checks the field count, and regular expressions validate the values. Nothing
is inferred.

A data line is valid when it has as many fields as the header, the header
names Amount and Class, every field but Class is empty, NaN or a plain
decimal number, and Class is exactly 0 or 1. Every other data line goes to
the quarantine with a reason, so a load never fails on dirty input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import config as C

TARGET_COLUMNS: tuple[str, ...] = ("Time",) + C.SIGNAL_COLUMNS + ("Amount", "Class")

# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent. No spaces, no thousands separators.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Quarantine reasons, in the order the checks apply.
REASON_NO_HEADER = "file has no header line"
REASON_HEADER_COLUMNS = "header lacks Amount or Class"
REASON_FIELD_COUNT = "wrong number of fields"
REASON_BAD_NUMBER = "field is not a decimal number"
REASON_BAD_LABEL = "Class is not 0 or 1"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def field_count(line: Column) -> Column:
    """Commas outside double-quoted sections, plus one."""
    unquoted = F.regexp_replace(line, '"[^"]*"', "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + F.lit(1)


def _parse_schema(width: int) -> str:
    return ", ".join(f"f{i} STRING" for i in range(width))


def classified(lines: DataFrame) -> DataFrame:
    """Every data line: whether it is ``valid``, the reason if not, and its raw target values.

    Parsing is costly, so store the result before reading the two parts of it.
    """
    cleaned = lines.select("file_name", "line_no", "line", clean_line(F.col("line")).alias("_text"))
    headers = cleaned.where(F.col("line_no") == 1).select(
        "file_name", F.col("_text").alias("_header"), field_count(F.col("_text")).alias("_hn"))
    # The widest header bounds the parse schema (a small aggregate over header lines).
    width = headers.agg(F.max("_hn")).collect()[0][0] or 1
    schema = _parse_schema(width)
    headers = headers.select(
        "file_name", "_header", "_hn",
        F.from_csv(F.col("_header"), schema, {"mode": "PERMISSIVE"}).alias("_hp"))
    headers = headers.select("file_name", "_header", "_hn",
                             F.array(*[F.col("_hp")[f"f{i}"] for i in range(width)]).alias("_names"))

    data = cleaned.where((F.col("line_no") > 1) & (F.col("_text") != ""))
    data = data.join(headers, "file_name", "left").where(
        F.col("_header").isNull() | (F.col("_text") != F.col("_header")))
    # Parse only lines whose field count matches their header: the rest fail
    # anyway, and this bounds the parser's work on long junk lines.
    # A quote that is never closed would swallow what follows it, so it fails too.
    closed = F.length(F.regexp_replace("_text", '[^"]', "")) % 2 == 0
    data = data.withColumn("_fits", (field_count(F.col("_text")) == F.col("_hn")) & closed)
    data = data.withColumn(
        "_p", F.when(F.col("_fits"), F.from_csv(F.col("_text"), schema, {"mode": "PERMISSIVE"})))
    data = data.withColumn("_f", F.array(*[F.col("_p")[f"f{i}"] for i in range(width)])).drop("_p")

    pos = {c: F.array_position(F.col("_names"), c).cast("int") for c in TARGET_COLUMNS}
    data = data.select("*", *[p.alias(f"_i_{c}") for c, p in pos.items()])
    class_pos = F.col("_i_Class")
    # Fields other than Class that are neither empty, NaN nor a decimal number.
    bad_fields = F.filter(
        F.col("_f"),
        lambda x, i: (i < F.col("_hn")) & (i + 1 != class_pos)
        & ~(x.isNull() | (x == "NaN") | x.rlike(DECIMAL_PATTERN)))
    numeric_ok = F.size(bad_fields) == 0
    value = {c: F.when(F.col(f"_i_{c}") > 0, F.try_element_at(F.col("_f"), F.col(f"_i_{c}")))
             for c in TARGET_COLUMNS}
    reason = (
        F.when(F.col("_header").isNull(), F.lit(REASON_NO_HEADER))
        .when((F.col("_i_Amount") == 0) | (class_pos == 0), F.lit(REASON_HEADER_COLUMNS))
        .when(~F.col("_fits"), F.lit(REASON_FIELD_COUNT))
        .when(~numeric_ok, F.lit(REASON_BAD_NUMBER))
        .when(~F.coalesce(value["Class"].isin("0", "1"), F.lit(False)), F.lit(REASON_BAD_LABEL))
    )
    return data.select("file_name", "line_no", "line", reason.isNull().alias("valid"), reason.alias("reason"),
                       *[value[c].alias(f"_v_{c}") for c in TARGET_COLUMNS])


def _number(raw: Column) -> Column:
    """Empty and NaN become NULL; anything else is a validated decimal number."""
    return F.when(raw.isNotNull() & (raw != "NaN"), raw.try_cast("double"))


def typed_rows(lines: DataFrame) -> DataFrame:
    """One typed row per valid line of ``classified``, columns mapped by header name."""
    return lines.select(
        "file_name", "line_no",
        *[_number(F.col(f"_v_{t}")).alias(t) for t in TARGET_COLUMNS if t != "Class"],
        F.col("_v_Class").cast("int").alias("Class"),
    )


def rejected(lines: DataFrame) -> DataFrame:
    """One row per invalid line of ``classified``: file_name, line_no, the line as stored, and why."""
    return lines.select("file_name", "line_no", "line", "reason")


def csv_ingest(lines: DataFrame) -> DataFrame:
    """The typed rows of raw export lines."""
    return typed_rows(classified(lines).where("valid"))


def csv_quarantine(lines: DataFrame) -> DataFrame:
    """The invalid lines among raw export lines."""
    return rejected(classified(lines).where("not valid"))
