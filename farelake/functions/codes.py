"""Code decoding and small value rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment type codes and their descriptions.
PAYMENT_TYPE_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
# Description of any other code, null included.
PAYMENT_TYPE_OTHER = "EMPTY"

# Payment types a staged trip may carry.
ACCEPTED_PAYMENT_TYPES = [1, 2, 3, 4, 5, 6]


def payment_type_description(code: Column) -> Column:
    """Decode an integer payment type; anything else is 'EMPTY'."""
    expr = None
    for value, text in PAYMENT_TYPE_DESCRIPTIONS.items():
        expr = (F.when(code == value, F.lit(text)) if expr is None
                else expr.when(code == value, F.lit(text)))
    return expr.otherwise(F.lit(PAYMENT_TYPE_OTHER))


def string_replace(col: Column, search: str, replacement: str) -> Column:
    """Replace every case-sensitive occurrence of ``search``."""
    return F.replace(col, F.lit(search), F.lit(replacement))
