"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder text for a null field in the common surrogate-key convention,
# so that ('a', null) and (null, 'a') hash differently.
NULL_FIELD_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column) -> Column:
    """Lowercase hex MD5 of the fields' text joined by '-'.

    Timestamps print as 'yyyy-MM-dd HH:mm:ss' with a fraction only when it
    is not zero; a null field becomes a fixed placeholder.
    """
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_FIELD_PLACEHOLDER)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
