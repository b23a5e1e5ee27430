"""CSV trip files held as text lines: (source_file, line_no, line).

Line 1 of a file is its header.  Fields are split at commas outside double
quotes, a quoted field loses its surrounding quotes, and an empty field is
null.  Conversion is strict: a line whose field count or any non-empty field
does not fit the declared schema is set aside with a reason, never loaded.
Everything runs as native column expressions, one pass over the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A comma followed by an even number of quotes up to the end of the line lies
# outside any quoted field.  Possessive quantifiers keep the look-ahead linear
# on lines with an unbalanced quote.
FIELD_SEPARATOR = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
INTEGER_TEXT = r"^[+-]?\d+$"
INTEGER_WITH_ZERO_FRACTION = r"^([+-]?\d+)(\.0*)?$"
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

QUARANTINE_COLUMNS = ["source_file", "line_no", "line", "reason"]


def split_fields(line: Column) -> Column:
    """Fields of a CSV line, split at commas outside double quotes.

    Lines without a quote take the plain single-character split; only quoted
    lines pay for the look-ahead.
    """
    return F.when(line.contains('"'), F.split(line, FIELD_SEPARATOR, -1)) \
        .otherwise(F.split(line, ",", -1))


def unquote(field: Column) -> Column:
    """Field text without surrounding double quotes; empty text becomes null."""
    text = F.regexp_replace(field, r'^"(.*)"$', "$1")
    return F.when(field == "", None).otherwise(text)


def convert(text: Column, data_type: T.DataType) -> Column:
    """Strict conversion of non-null field text; null when the text does not fit."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        digits = F.regexp_extract(text, INTEGER_WITH_ZERO_FRACTION, 1)
        return F.when(digits != "", digits.try_cast(data_type))
    if isinstance(data_type, T.DoubleType):
        return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(data_type))
    if isinstance(data_type, T.TimestampNTZType):
        return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast(data_type))
    raise ValueError(f"unsupported CSV column type {data_type}")


def field_count(line: Column) -> Column:
    """Number of fields of a CSV line: commas outside quoted sections, plus one."""
    return F.size(F.split(F.regexp_replace(line, r'"[^"]*"', ""), ",", -1))


def parse_lines(lines: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Split data lines into typed rows and quarantined lines.

    Returns (valid, invalid).  `valid` has `source_file`, `line_no` and the
    schema's columns by position; `invalid` has source_file, line_no, line and
    reason.  Line 1 (the header) is neither.  Fields are cut by Spark's CSV
    parser (`from_csv`, quotes removed) and converted strictly.
    """
    n = len(schema.fields)
    names = schema.fieldNames()
    as_text = T.StructType([T.StructField(f"_t{i}", T.StringType()) for i in range(n)])
    texts = lines.where(F.col("line_no") != 1).select(
        "source_file", "line_no", "line", field_count(F.col("line")).alias("_n"),
        F.from_csv(F.col("line"), as_text.simpleString()).alias("_t"))
    values = [convert(F.col(f"_t._t{i}"), f.dataType) for i, f in enumerate(schema.fields)]
    bad = [F.when(F.col(f"_t._t{i}").isNotNull() & v.isNull(), F.lit(name))
           for i, (v, name) in enumerate(zip(values, names))]
    reason = F.when(F.col("_n") != n, F.format_string("expected %d fields, found %d",
                                                       F.lit(n), F.col("_n"))) \
        .otherwise(F.concat_ws(",", *bad))
    row = F.struct(*[v.alias(name) for v, name in zip(values, names)],
                   F.when(reason == "", None).otherwise(reason).alias("_reason"))
    # Generating the typed row keeps the validity filter above the conversion,
    # so every field is converted once per line rather than once per predicate.
    typed = texts.select("source_file", "line_no", "line", F.inline(F.array(row)))
    valid = typed.where(F.col("_reason").isNull()).select("source_file", "line_no", *names)
    invalid = typed.where(F.col("_reason").isNotNull()).select(
        "source_file", "line_no", "line", F.concat(F.lit("invalid: "), "_reason").alias("reason"))
    return valid, invalid


def header_names(lines: DataFrame, file_name: str) -> list[str]:
    """Column names from line 1 of one file (a single row reaches the driver)."""
    row = lines.where((F.col("source_file") == file_name) & (F.col("line_no") == 1)) \
        .select(split_fields(F.col("line")).alias("f")).first()
    if row is None:
        raise ValueError(f"{file_name} has no header line")
    return [unquote_text(x) for x in row["f"]]


def unquote_text(text: str) -> str:
    return text[1:-1] if len(text) >= 2 and text[0] == text[-1] == '"' else text


def read_as_text(lines: DataFrame, file_name: str) -> tuple[DataFrame, DataFrame]:
    """One file's data lines with header names and every column as text.

    Returns (rows, set_aside); lines with a field count other than the
    header's are set aside.
    """
    names = header_names(lines, file_name)
    body = lines.where((F.col("source_file") == file_name) & (F.col("line_no") != 1)) \
        .select("source_file", "line_no", "line", split_fields(F.col("line")).alias("_f"))
    ok = F.size("_f") == len(names)
    rows = body.where(ok).select(*[unquote(F.get(F.col("_f"), i)).alias(name)
                                   for i, name in enumerate(names)])
    aside = body.where(~ok).select("source_file", "line_no", "line",
                                   F.lit("wrong field count").alias("reason"))
    return rows, aside


def infer_types(lines: DataFrame) -> DataFrame:
    """Per (source_file, column_name) the narrowest type every value fits.

    bigint for optionally signed digit strings, else double for decimal
    numbers, else timestamp for 'yyyy-MM-dd HH:mm:ss', else string; string when
    a column has no value.  Only lines with the header's field count count and
    empty fields are ignored.  Values are reduced per (file, field count, place)
    inside every map task; only these few rows are shuffled and meet the headers.
    """
    fields = lines.select("source_file", "line_no", split_fields(F.col("line")).alias("_f"))
    header = fields.where(F.col("line_no") == 1).dropDuplicates(["source_file"]) \
        .select("source_file", F.col("_f").alias("_names"))
    values = fields.where(F.col("line_no") != 1) \
        .select("source_file", F.size("_f").alias("_n"), F.posexplode("_f").alias("pos", "_raw")) \
        .select("source_file", "_n", "pos", unquote(F.col("_raw")).alias("v")).where(F.col("v").isNotNull())
    kinds = values.groupBy("source_file", "_n", "pos").agg(
        F.bool_and(F.col("v").rlike(INTEGER_TEXT)).alias("_int"),
        F.bool_and(F.col("v").rlike(DECIMAL_TEXT)).alias("_dec"),
        F.bool_and(F.col("v").rlike(TIMESTAMP_TEXT)).alias("_ts"))
    names = header.select("source_file", F.size("_names").alias("_n"), F.posexplode("_names").alias("pos", "_name"))
    inferred = (F.when(F.col("_int"), "bigint").when(F.col("_dec"), "double")
                .when(F.col("_ts"), "timestamp").otherwise("string"))
    return names.join(kinds, ["source_file", "_n", "pos"], "left").select(
        "source_file", F.regexp_replace("_name", r'^"(.*)"$', "$1").alias("column_name"),
        inferred.alias("inferred_type"))


def file_size_profile(lines: DataFrame) -> DataFrame:
    """Per file: lines (header included) and bytes (UTF-8 length + 1 per line)."""
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"))
