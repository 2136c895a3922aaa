"""Column functions for extracting the host, registered domain and top-level domain from URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_PATTERN = (
    r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
# Match the last two labels, or three for a country-code second-level domain such as co.uk.
_DOMAIN_PATTERN = r"[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$|^[^.]+$"


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or trailing dot, or null if the URL has no host."""
    return F.nullif(
        F.rtrim(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(".")), F.lit("")
    )


def extract_domain(host: Column) -> Column:
    """Return the registered domain of a host."""
    return F.regexp_extract(host, _DOMAIN_PATTERN, 0)


def extract_tld(host: Column) -> Column:
    """Return the top-level domain of a host."""
    return F.substring_index(host, ".", -1)
