"""Text expressions: control-character trimming, strict integers, name keys."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Every character with code point U+0000 to U+0020: blank, tab, line breaks
# and the other controls.  The row rules trim exactly these from both ends.
CONTROL_CHARS = "".join(chr(code) for code in range(0x21))

# An optional sign followed by decimal digits, nothing else.
INT_PATTERN = r"^[+-]?[0-9]+$"


def trim_control(column: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020 (Spark's ``trim``
    only removes blanks)."""
    col = F.col(column) if isinstance(column, str) else column
    return F.btrim(col, F.lit(CONTROL_CHARS))


def int32_or_null(column: Column | str) -> Column:
    """Parse trimmed text as a signed 32-bit integer, NULL unless it is an
    optional sign and digits within range (so '', '1.5', '1e3' are NULL)."""
    col = F.col(column) if isinstance(column, str) else column
    return F.when(col.rlike(INT_PATTERN), col.try_cast("int"))


def replace_commas_expr(column: Column | str) -> Column:
    """Turn every ',' into '.', leaving all other characters alone."""
    col = F.col(column) if isinstance(column, str) else column
    return F.translate(col, ",", ".")


def name_key(column: Column | str) -> Column:
    """Matching key for names: Unicode NFKC, full case folding, runs of
    white space collapsed to one blank, trimmed.

    Spark has no Unicode normalisation function, so this one step runs as an
    Arrow-batched pandas UDF; everything around it stays in the JVM.  The
    function is built here so it travels to the executors by value and
    needs nothing but the standard library there.
    """
    space_run = re.compile(r"\s+")

    def one(value):
        if value is None:
            return None
        folded = unicodedata.normalize("NFKC", value).casefold()
        return space_run.sub(" ", folded).strip()

    @pandas_udf(T.StringType())
    def batch(values: pd.Series) -> pd.Series:
        return values.map(one)

    col = F.col(column) if isinstance(column, str) else column
    return batch(col)
