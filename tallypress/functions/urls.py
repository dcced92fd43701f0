"""Extract query parameters from logged URLs, which are often too malformed for ``parse_url``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for an id that is present but not numeric. The database never assigns this value.
INVALID_ID = 0


def extract_query_string(url: Column | str) -> Column:
    """Return everything after the first ``?``, or an empty string if there is none."""
    return F.regexp_extract(url, r"(?s)\?(.*)", 1)


def has_parameter(query: Column, name: str) -> Column:
    """Check whether the query has a parameter with this exact name, with or without a value."""
    return query.rlike(rf"(?:\A|&){re.escape(name)}(?:[=&]|\z)")


def get_last_parameter(query: Column, name: str) -> Column:
    """Return the parameter's last value without URL-decoding it, or null if it is absent."""
    pattern = rf"(?:\A|&){re.escape(name)}(?:=([^&]*+))?(?=&|\z)"
    return F.try_element_at(F.regexp_extract_all(query, F.lit(pattern), 1), F.lit(-1))


def parse_article_id(value: Column) -> Column:
    """Parse a parameter value as an article id, returning ``INVALID_ID`` if not all digits."""
    # Only %30 to %39 decode to digits; any other escape makes the id invalid anyway.
    decoded = F.regexp_replace(value, "%3([0-9])", "$1")
    article_id = F.when(decoded.rlike(r"\A[0-9]++\z"), decoded.try_cast("long"))
    return F.when(value.isNotNull(), F.coalesce(article_id, F.lit(INVALID_ID)))
