"""Text renderings of values and the row fingerprint built from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"


def plain_number_text(col: Column) -> Column:
    """Shortest plain decimal text of a double: no exponent, no trailing zeros.

    10.0 renders as '10', 0.1 as '0.1', 1e7 as '10000000'.  The double goes
    through a wide decimal (Spark takes the shortest decimal that round-trips)
    and the zeros of the fixed scale are trimmed.  NaN and infinities keep
    Spark's own text.
    """
    fixed = col.try_cast(T.DecimalType(38, 18)).cast("string")
    trimmed = F.regexp_replace(fixed, r"\.?0+$", "")
    return F.when(fixed.isNull() & col.isNotNull(), col.cast("string")).otherwise(trimmed)


def value_text(col: Column, data_type: T.DataType) -> Column:
    """Text of a value as the fingerprint reads it; null is ''."""
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        text = plain_number_text(col.cast("double"))
    elif isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(col, SECOND_FORMAT)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def fingerprint(df: DataFrame, columns: Sequence[str], separator: str = "") -> Column:
    """Lower-case hex MD5 over the texts of `columns`, in order.

    With the default empty separator different field splits can collide, e.g.
    zones (1, 23) and (12, 3); pass a separator to rule that out.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    texts = [value_text(F.col(c), types[c]) for c in columns]
    return F.md5(F.concat_ws(separator, *texts))


def format_timestamp_columns(df: DataFrame) -> DataFrame:
    """Render every timestamp column as text to the second; fractions are cut."""
    timestamp_types = (T.TimestampType, T.TimestampNTZType)
    return df.select(*[
        F.date_format(F.col(f.name), SECOND_FORMAT).alias(f.name)
        if isinstance(f.dataType, timestamp_types) else F.col(f.name)
        for f in df.schema.fields
    ])
