"""Text normalisation that Spark SQL has no built-in for.

Unicode NFC runs as a vectorized pandas UDF: Arrow moves whole batches and
the Python side is one call to ``unicodedata.normalize`` per value.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c: Column) -> Column:
    """Unicode NFC form of a string column; NULL stays NULL."""
    return _nfc(c)
