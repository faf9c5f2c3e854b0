"""Strict conversion between text and typed values, shared by the file imports and exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    StringType,
)

from tallyhouse.functions.columns import ColumnOrName, as_column

# Validation pattern for each type. A plain cast would also accept '1e3', ' 7' or 'yes'.
_TYPE_PATTERNS = {
    IntegralType: r"\A[+-]?[0-9]+\z",
    DecimalType: r"\A[+-]?[0-9]+(\.[0-9]+)?\z",
    BooleanType: r"\A(0|1|false|true)\z",
}


def try_parse_text(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed or overflows the type.

    Extra decimal places are rounded half away from zero.
    """
    text = as_column(text)
    if isinstance(data_type, StringType):
        return text
    for type_class, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, type_class):
            return F.when(text.rlike(pattern), text).try_cast(data_type)
    return text.try_cast(data_type)


def to_text(value: ColumnOrName, data_type: DataType) -> Column:
    """Serialize ``value`` in the format ``try_parse_text`` reads: booleans as 0 or 1, decimals at full scale."""
    value = as_column(value)
    return (value.cast("int") if isinstance(data_type, BooleanType) else value).cast(
        "string"
    )
