"""Safe casts that return null for values the target type cannot represent."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    substring_index,
    timestamp_add,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Accepted string formats for numbers and timestamps. Spark's casts also accept values such as
# 'NaN', '1e3' or a date without a time, but in an export these indicate corrupt data.
_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_NON_ZERO_FRACTION = r"\.0*[1-9]"


def safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast to the target type. Integer casts truncate, and return null on NaN or overflow.

    TimestampType values are interpreted in UTC, regardless of the session time zone.
    """
    if source_type == target_type:
        return value
    if isinstance(source_type, TimestampType):
        epoch = lit("1970-01-01").cast("timestamp_ntz")
        value = timestamp_add("MICROSECOND", unix_micros(value), epoch)
    type_name = target_type.simpleString()
    if not isinstance(source_type, StringType):
        return value.try_cast(type_name)
    text = trim(value)
    if isinstance(target_type, IntegralType):
        return when(
            text.rlike(_NUMBER), substring_index(text, ".", 1).try_cast(type_name)
        )
    if isinstance(target_type, NumericType):
        return when(text.rlike(_NUMBER), text.try_cast(type_name))
    if isinstance(target_type, TimestampNTZType):
        return when(text.rlike(_TIME), text.try_cast(type_name))
    return text.try_cast(type_name)


def loses_fraction(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Return true where `safe_cast` to an integer type truncates a non-zero fractional part."""
    if not (
        isinstance(target_type, IntegralType)
        and isinstance(source_type, StringType | FractionalType)
    ):
        return lit(False)
    truncated = safe_cast(value, source_type, target_type)
    if isinstance(source_type, StringType):
        return value.rlike(_NON_ZERO_FRACTION) & truncated.isNotNull()
    return truncated != value
