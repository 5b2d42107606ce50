"""Column expressions for splitting text into lines and words and for normalizing keys."""

from __future__ import annotations

import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from lulltrack.functions.clock import as_column

# Characters trimmed from both ends of a key: space, tab, no-break space, comma, period,
# semicolon and double quote.
TRIM_CHARACTERS = ' \t\N{NO-BREAK SPACE},.;"'

LINE_END_PATTERN = r"\r\n|\n|\r"


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty or contains only spaces. Tabs do not count as blank."""
    return F.rtrim(line) == ""


def words(line: Column | str) -> Column:
    """Split a line on single spaces, keeping empty tokens except trailing ones.

    An empty line yields one empty token, and a line of only spaces yields an empty array.
    """
    line = as_column(line)
    only_spaces = is_blank(line) & (line != "")
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(F.rtrim(line), " ")
    )


def strip_trailing_newline(text: Column | str) -> Column:
    return F.regexp_replace(text, rf"(?:{LINE_END_PATTERN})\z", "")


def lines(text: Column | str) -> Column:
    """Split text on LF, CRLF or CR, ignoring one trailing newline. Empty text yields null."""
    return F.when(
        as_column(text) != "", F.split(strip_trailing_newline(text), LINE_END_PATTERN)
    )


def clean_key(key: Column | str) -> Column:
    """Normalize a key to Unicode NFC, lowercase its ASCII letters and strip ``TRIM_CHARACTERS``."""
    key = as_column(key)

    @F.pandas_udf("string")
    def normalize_nfc(keys: pd.Series) -> pd.Series:
        return keys.str.normalize("NFC")

    # Spark has no Unicode normalization. ASCII is already NFC, so only send other keys to the UDF.
    non_ascii_key = F.when(F.octet_length(key) > F.length(key), key)
    normalized = F.coalesce(normalize_nfc(non_ascii_key), key)
    lowercased = F.translate(normalized, string.ascii_uppercase, string.ascii_lowercase)
    return F.btrim(lowercased, F.lit(TRIM_CHARACTERS))
