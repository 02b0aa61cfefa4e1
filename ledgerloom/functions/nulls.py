"""Not-available tokens: field texts that load as NULL.

Matching is exact (case and white space matter) and applies to every column alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard not-available spellings of CSV readers, the empty field first.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def is_na_token(text: Column, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    return text.isin(*tokens)


def null_if_token(text: Column, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """NULL when the whole text is a not-available token, else the text unchanged."""
    return F.when(~text.isin(*tokens), text)
