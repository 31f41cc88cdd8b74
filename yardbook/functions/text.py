"""Normalization of labels and other strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)
# Placeholder for a null label, which users can see and select.
MISSING_LABEL = "nan"
# Maximum sheet name length in a spreadsheet.
SHEET_NAME_LENGTH = 31


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace.

    Nearly all values start and end with a visible ASCII character. Checking those two bytes first
    is several times cheaper than trimming every value.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def clean_label(text: Column) -> Column:
    """Trim a label for display, replacing null with ``nan``."""
    return F.coalesce(strip(text), F.lit(MISSING_LABEL))


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null, preserving whitespace."""
    return F.when(text != "", text)


def sheet_name(category: Column) -> Column:
    """Truncate a category to its export sheet name. Long categories may share a sheet."""
    return F.substring(category, 1, SHEET_NAME_LENGTH)


def folder_name(text: Column) -> Column:
    """Build a readable, portable directory name with a hash suffix to avoid collisions."""
    return F.concat_ws(
        "-", F.regexp_replace(text, "[^A-Za-z0-9]+", "_"), F.hex(F.xxhash64(text))
    )
