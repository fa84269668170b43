"""Name normalisation for spotting spelling variants.

``normalised = NFC form, case-folded, outer white space trimmed, inner runs of
white space collapsed to one space``. Spark has no Unicode normal-form or full
case-folding function, so this one small step is an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(r"\s+")


def normalise(text: str | None) -> str | None:
    if text is None:
        return None
    folded = unicodedata.normalize("NFC", text).casefold()
    return _SPACES.sub(" ", folded).strip()


@F.pandas_udf(T.StringType())
def normalise_col(texts: pd.Series) -> pd.Series:
    return texts.map(normalise)
