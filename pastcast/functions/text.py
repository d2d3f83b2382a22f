"""Small text helpers for name records."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pastcast.udf_shipping import ship_by_value

ship_by_value(__name__)

WHITE_SPACE = r"(?U)\s+"


def squeezed(text: Column) -> Column:
    """Text with leading and trailing white space removed and inner runs made one space."""
    return F.trim(F.regexp_replace(F.regexp_replace(text, WHITE_SPACE, " "), r"^ | $", ""))


def _nfc_series(text: pd.Series) -> pd.Series:
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def nfc(text: Column) -> Column:
    """Unicode NFC form; Spark has no built-in normalization, so Arrow batches go to Python."""
    return F.pandas_udf(_nfc_series, "string")(text)
