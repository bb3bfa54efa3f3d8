"""Vectorized Unicode helpers that Spark lacks as built-ins."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql.functions import pandas_udf


@pandas_udf("string")
def nfc_udf(s: pd.Series) -> pd.Series:
    """NFC-normalize each string of an Arrow batch; nulls stay null."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)
