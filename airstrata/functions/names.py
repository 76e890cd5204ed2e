"""Station names in one spelling."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _composed(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def clean_name(c: Column) -> Column:
    """The name without spaces at its ends, Unicode composed (NFC).

    Spark has no Unicode normalisation of its own, so this runs in Python: apply it to
    distinct names, not to every reading.
    """
    return _composed(F.trim(c))
