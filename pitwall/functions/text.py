"""Text formatting of metric values."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _two_decimals(values: pd.Series) -> pd.Series:
    # Nulls arrive as NaN here; the caller maps a null input back to null.
    return values.map(lambda x: format(float(x), ".2f"))


def two_decimals(c: Column, suffix: str = "") -> Column:
    """A number as text with exactly two decimals; null stays null.

    The digits are those of the two-decimal number nearest to the double's exact
    binary value, with an exact tie going to the even digit (so a stored 2.675,
    whose binary value lies just below 2.675, gives "2.67"). Spark's
    ``format_string`` rounds the shortest decimal form half-up instead, which
    would give "2.68"; this helper is applied to single metric values, so a
    vectorised Python formatter costs nothing measurable.
    """
    text = _two_decimals(c.cast("double"))
    if suffix:
        text = F.concat(text, F.lit(suffix))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(text)
