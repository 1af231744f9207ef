"""Null defaults chosen by column type, as the silver layer applies them.

Integers become 0, text 'Não informado' ("not provided"), dates 1900-01-01, timestamps
1900-01-01 00:00:00 UTC and booleans false. Long, double and decimal columns keep their
nulls unless ``all_numeric`` is asked for, and NaN is never touched.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

STRING_DEFAULT = "Não informado"
DATE_SENTINEL = "1900-01-01"
TIMESTAMP_SENTINEL = "1900-01-01 00:00:00"
# Seconds from the epoch to 1900-01-01 00:00:00 UTC.
_SENTINEL_EPOCH_SECONDS = -2208988800

_OTHER_NUMERIC = (LongType, DoubleType, FloatType, DecimalType, ShortType, ByteType)


def default_for(data_type: DataType, all_numeric: bool = False) -> Column | None:
    """The fill value for a column type, or None when nulls of that type are kept."""
    if isinstance(data_type, IntegerType):
        return F.lit(0)
    if isinstance(data_type, StringType):
        return F.lit(STRING_DEFAULT)
    if isinstance(data_type, DateType):
        return F.lit(DATE_SENTINEL).cast("date")
    if isinstance(data_type, TimestampType):
        return F.timestamp_seconds(F.lit(_SENTINEL_EPOCH_SECONDS))
    if isinstance(data_type, TimestampNTZType):
        return F.lit(TIMESTAMP_SENTINEL).cast("timestamp_ntz")
    if isinstance(data_type, BooleanType):
        return F.lit(False)
    if all_numeric and isinstance(data_type, _OTHER_NUMERIC):
        return F.lit(0).cast(data_type)
    return None
