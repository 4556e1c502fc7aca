"""Text normalization that Spark has no built-in for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def normalized_id(ids: pd.Series) -> pd.Series:
    """NFC form, trimmed of white space at both ends, lower-cased by Unicode's default rules."""
    return ids.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())
