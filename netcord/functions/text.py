"""Text normalization for string matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark has no function for Unicode normalization, but it ships ICU for its collations.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase text and strip accents (combining marks after canonical decomposition)."""
    lowercased = F.lower(text)
    decomposed = F.java_method(
        F.lit(_NORMALIZER), F.lit("decompose"), lowercased, F.lit(False)
    )
    has_non_ascii = F.octet_length(text) > F.char_length(text)
    return F.when(has_non_ascii, F.regexp_replace(decomposed, r"\p{M}", "")).otherwise(
        lowercased
    )


def lower_and_trim(text: Column | str) -> Column:
    """Lowercase text and strip leading and trailing spaces."""
    return F.lower(F.trim(text))
