"""Type conversions with explicit, engine-independent rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.schemas import NUMERIC

# Text that is a whole decimal number: optional sign, digits, optional
# surrounding white space.  '1.0', 'x' and '' are not.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def safe_cast_integer(col: Column, source_type: T.DataType) -> Column:
    """Cast to a 64-bit integer, giving null where the value is not one.

    Integers pass through; fractional numbers round half away from zero;
    text must be a whole decimal number, with optional sign and surrounding
    space.  Anything else, overflow included, is null.
    """
    if isinstance(source_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return col.cast("long")
    if isinstance(source_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        return F.round(col, 0).try_cast("long")
    if isinstance(source_type, T.StringType):
        return F.regexp_extract(col, INTEGER_TEXT, 1).try_cast("long")
    return col.try_cast("long")


def cast_numeric(col: Column) -> Column:
    """Cast to the exact decimal used for money and distance.

    The value is rounded to nine decimal places; unparsable text fails the
    job (the cast is ANSI).
    """
    return col.cast(NUMERIC)


def round_numeric(col: Column, scale: int = 2, precision: int = 10) -> Column:
    """Round to ``scale`` places, halves away from zero, as a decimal."""
    return col.cast(T.DecimalType(precision, scale))


def parse_timestamp(col: Column) -> Column:
    """Parse or cast to a zone-less timestamp; bad text fails the job."""
    return col.cast(T.TimestampNTZType())


def whole_or_fail(col: Column, name: str) -> Column:
    """A number (or numeric text) as a 64-bit integer; null stays null and a
    real fraction fails the job.  '3', '3.0' and 3.0 all give 3."""
    # decimal(28, 9) holds every 64-bit integer with nine places to spare, and
    # keeps the comparison below exact (wider decimals would be capped at 38
    # digits and lose the fraction).
    exact = col.cast(T.DecimalType(28, 9))
    whole = exact.cast(T.DecimalType(28, 0))
    return (
        F.when(exact.isNull(), F.lit(None).cast("long"))
        .when(exact == whole, whole.cast("long"))
        .otherwise(F.raise_error(F.concat(
            F.lit(f"column {name}: not a whole number: "), col.cast("string"))).cast("long"))
    )


def strict_whole_long(col: Column, name: str) -> Column:
    """Read text such as '3' or '3.0' as the integer 3 and fail on '3.5'.

    Used where a declared integer column may have been written through a
    floating-point type.  Empty text is null.
    """
    return whole_or_fail(F.when(F.trim(col) != "", F.trim(col)), name)
