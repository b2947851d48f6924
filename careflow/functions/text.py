"""Text normalisation that Spark's built-in functions cannot express."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(r"\s+")


def normalise_name_value(value: str | None) -> str | None:
    """Unicode NFKC, trimmed, inner white-space runs as one space, upper case."""
    if value is None:
        return None
    text = unicodedata.normalize("NFKC", value)
    return _SPACES.sub(" ", text).strip().upper()


@F.pandas_udf(T.StringType())
def _normalise_name(values: pd.Series) -> pd.Series:
    return values.map(normalise_name_value, na_action="ignore")


def normalise_name(c: Column | str) -> Column:
    """Name as compared across enrolments (Arrow-batched; NFKC has no built-in)."""
    return _normalise_name(F.col(c) if isinstance(c, str) else c)
