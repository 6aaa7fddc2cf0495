"""Integer arithmetic that fails on overflow, whether or not the session is in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def checked_cast(number: Column, data_type: str) -> Column:
    """Cast to the integer type `data_type`, raising an error on overflow instead of returning null."""
    error_message = F.concat(
        number.cast("string"), F.lit(f" does not fit the type {data_type}")
    )
    return F.when(
        number.isNotNull(),
        F.coalesce(number.try_cast(data_type), F.raise_error(error_message)),
    )
