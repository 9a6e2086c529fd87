"""Text normalization and matching."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property; Spark's trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def contains_all_keywords(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains every lowercase keyword, ignoring case but not accents."""
    lowercased = F.lower(text)
    return reduce(
        and_, (lowercased.contains(keyword) for keyword in keywords), F.lit(True)
    )


def normalize_text(text: Column) -> Column:
    """Apply NFD normalization, strip accents, lowercase, and collapse and trim whitespace."""

    @F.pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD")

    unaccented = F.lower(F.regexp_replace(decompose(text), r"\p{Mn}", ""))
    return F.trim(F.regexp_replace(unaccented, r"\p{IsWhite_Space}+", " "))


def extract_family_number(certificate: Column) -> Column:
    """Extract the family number from a certificate such as ``0000412/01``, or null if malformed."""
    return F.when(
        certificate.rlike(r"\A[0-9]+/[0-9]+\z"), F.substring_index(certificate, "/", 1)
    )


def is_holder_certificate(certificate: Column) -> Column:
    """Check whether a certificate belongs to the policyholder (member suffix zero)."""
    return certificate.rlike(r"/0+\z")
