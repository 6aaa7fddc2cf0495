"""Domain and host extraction for company websites."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def domain(website: Column) -> Column:
    """Return the lowercase text before the first slash, as stored in members (`https:` for a full URL)."""
    return F.lower(F.substring_index(website, "/", 1))


def host(website: Column) -> Column:
    """Extract the hostname without scheme, `www.`, port or path. Return null if it has no dot."""
    hostname = F.regexp_extract(
        F.lower(F.trim(website)), r"\A(?:[a-z]+://)?(?:www\.)?([^/?#:]*)", 1
    )
    return F.when(hostname.contains("."), hostname)
