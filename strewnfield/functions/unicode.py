"""Unicode normal forms, the one text operation Spark SQL has no function for.

A vectorised pandas UDF: rows travel to Python in Arrow batches. Callers
apply it to distinct values only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@F.pandas_udf("string")
def _nfc(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def nfc(text: Column) -> Column:
    """NFC (canonical composition) form of ``text``."""
    return _nfc(text)
