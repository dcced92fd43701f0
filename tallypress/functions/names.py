"""Username normalization matching a case- and accent-insensitive database collation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def folded_name(name: Column) -> Column:
    """Normalize a name to lowercase NFD, removing nonspacing marks and trailing spaces.

    Spark has no built-in Unicode decomposition, so non-ASCII names fall back to a pandas UDF.
    """

    # Defined locally so it is pickled by value and executors don't need this package installed.
    @F.pandas_udf("string")
    def fold_unicode(names: pd.Series) -> pd.Series:
        def fold_text(text: str) -> str:
            decomposed = unicodedata.normalize("NFD", text)
            return "".join(
                c for c in decomposed if unicodedata.category(c) != "Mn"
            ).lower()

        return names.map(fold_text, na_action="ignore")

    non_ascii_name = F.when(F.octet_length(name) > F.char_length(name), name)
    return F.rtrim(F.coalesce(fold_unicode(non_ascii_name), F.lower(name)))
