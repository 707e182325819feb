"""Name keys for matching zone and species names written in different ways.

Names are equal when they agree after Unicode NFC normalisation, trimming,
collapsing runs of white space (no-break spaces included) and case
folding.  Spark has no NFC function, so the key is built by a vectorised
pandas UDF; it runs on executors over Arrow batches.
"""

from __future__ import annotations

import unicodedata

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_name(s: str | None) -> str | None:
    """Python form of the name key, for one value."""
    if s is None:
        return None
    s = unicodedata.normalize("NFC", s)
    s = " ".join(s.split())
    return unicodedata.normalize("NFC", s.casefold())


@F.pandas_udf(T.StringType())
def _name_key_udf(s: pd.Series) -> pd.Series:
    return s.map(normalize_name, na_action="ignore")


# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def name_key(c: Column | str) -> Column:
    """Column of normalised name keys."""
    c = F.col(c) if isinstance(c, str) else c
    return _name_key_udf(c)


def trimmed_lower(c: Column | str) -> Column:
    """Trimmed, lower-cased text for codes such as collection names."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))
