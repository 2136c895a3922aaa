"""Default values for missing feed fields, and null/empty checks for identifier columns."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.schemas import FLAG, IN_TRANSIT, INT, LONG, TEXT

_DEFAULTS_BY_TYPE = {TEXT: "", INT: 0, LONG: 0, FLAG: False}
_DEFAULTS_BY_NAME = {"current_status": IN_TRANSIT}


def with_defaults(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and fill nulls with their protobuf defaults: '', 0, false or ``IN_TRANSIT``."""
    selected_df = df.select(*columns)
    defaults = {
        field.name: _DEFAULTS_BY_NAME.get(field.name, _DEFAULTS_BY_TYPE[field.dataType])
        for field in selected_df.schema
        if field.dataType in _DEFAULTS_BY_TYPE
    }
    return selected_df.fillna(defaults)


def has_text(*columns: str) -> Column:
    """Return true if none of ``columns`` is null or empty, otherwise false or null (equivalent in a filter)."""
    return reduce(and_, (F.col(name) != "" for name in columns))


def is_blank(column: Column) -> Column:
    """Return whether ``column`` is null or an empty string."""
    return column.isNull() | (column == "")
