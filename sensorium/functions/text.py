"""Text cleaning as native column expressions.

Spark's ``trim`` removes only spaces. Producers and validators strip every
Unicode white-space character (tabs, line breaks, no-break spaces, the
ideographic space and the file, group, record and unit separators), so these
functions use a regular expression with Unicode classes instead.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Every character Python's str.strip() removes: Unicode white space plus the four
# ASCII separators U+001C to U+001F.
WHITE_SPACE = "".join(chr(c) for c in range(0x10000) if chr(c).isspace())


def strip_space(c: Column) -> Column:
    """Remove white space at both ends."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_blank(c: Column) -> Column:
    """True when the text is empty after stripping (false for null)."""
    return F.length(strip_space(c)) == 0


def clean_labels(labels: Column) -> Column:
    """Strip each label and drop the ones left empty; order, case and repeats are kept."""
    return F.filter(F.transform(labels, strip_space), lambda s: s.isNotNull() & (F.length(s) > 0))


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form, which Spark has no built-in for; runs on Arrow batches."""
    return s.map(lambda x: unicodedata.normalize("NFC", x) if isinstance(x, str) else None)


def _fold(c: Column) -> Column:
    return F.lower(strip_space(c))


def fold_label(c: Column) -> Column:
    """Comparable form of a label: Unicode NFC, stripped, lower case."""
    return _fold(nfc(c))


def fold_labels(labels: Column) -> Column:
    """Fold each label (NFC, stripped, lower case), drop blanks and keep each once.

    The array is joined with a separator, which is escaped inside labels, normalised in
    one vectorised call and split again, so the Python step sees one value per row.
    """
    sep, mark = "\u0000", "\u0001"
    escaped = F.transform(labels, lambda s: F.replace(F.replace(s, F.lit(mark), F.lit(mark + "1")), F.lit(sep), F.lit(mark + "0")))
    joined = nfc(F.array_join(escaped, sep))
    restored = F.transform(
        F.split(joined, sep, -1), lambda s: F.replace(F.replace(s, F.lit(mark + "0"), F.lit(sep)), F.lit(mark + "1"), F.lit(mark))
    )
    parts = F.when(F.size(labels) > 0, restored).otherwise(F.array().cast("array<string>"))
    folded = F.filter(F.transform(parts, _fold), lambda s: s.isNotNull() & (F.length(s) > 0))
    return F.array_distinct(folded)
