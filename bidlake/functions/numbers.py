"""Lenient text-to-number conversion for raw log fields.

Raw logs are written by many producers, so number fields hold padding, junk,
overflowing values and non-ASCII digits.  Conversion never fails a job: a field
that is not a valid number becomes 0 (ints) or 0.0 (doubles).

The accepted forms are those of the JVM's own number parsers, because that is
how the log was always read:

* ints: an optional sign and decimal digits (any script's decimal digits in the
  Basic Multilingual Plane, so the full-width '１' is 1), fitting in 32 bits, and
  nothing else - no padding, no fraction, no exponent;
* doubles: a Java floating literal (padding allowed, hex forms and an f/d suffix
  accepted), plus 'NaN' and 'Infinity' with an optional sign.  Other spellings of
  those two words, such as 'nan' or 'inf', are not numbers.

Everything stays a built-in Spark expression, so the conversion runs inside
whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decimal_digit_table() -> tuple[str, str]:
    """Every BMP decimal digit (Unicode category Nd) and its ASCII equivalent."""
    chars = [chr(c) for c in range(0x10000) if unicodedata.category(chr(c)) == "Nd"]
    return "".join(chars), "".join(str(unicodedata.decimal(ch)) for ch in chars)


UNICODE_DIGITS, ASCII_DIGITS = _decimal_digit_table()

_ASCII_INT_PATTERN = r"\A[+-]?[0-9]+\z"
_ANY_DIGITS_INT_PATTERN = r"\A[+-]?\p{Nd}+\z"
# Spark's cast also reads these words in any case; the JVM parser reads only
# the exact spellings 'NaN' and 'Infinity', so other spellings are rejected.
_SPECIAL_WORD_ANY_CASE = r"\A[\x00-\x20]*[+-]?(?i:nan|inf|infinity)[\x00-\x20]*\z"
_SPECIAL_WORD_EXACT = r"\A[\x00-\x20]*[+-]?(NaN|Infinity)[\x00-\x20]*\z"


def parse_int(text: Column) -> Column:
    """The value of an int field, or NULL when it is not a plain 32-bit integer.

    ASCII digits take one pattern test and a cast; only text made of other
    decimal digits is translated to ASCII first (supplementary-plane digits
    are left untranslated and so rejected, as the JVM parser does).
    """
    translated = F.translate(text, UNICODE_DIGITS, ASCII_DIGITS)
    return (
        F.when(text.rlike(_ASCII_INT_PATTERN), text.try_cast("int"))
        .when(text.rlike(_ANY_DIGITS_INT_PATTERN), translated.try_cast("int"))
    )


def parse_double(text: Column) -> Column:
    """The value of a double field, or NULL when it is not a Java floating literal.

    The cast does the work; the spelling of NaN and Infinity is only checked
    when the cast produced one of them.
    """
    value = text.try_cast("double")
    special = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    misspelt = text.rlike(_SPECIAL_WORD_ANY_CASE) & ~text.rlike(_SPECIAL_WORD_EXACT)
    return F.when(special & misspelt, F.lit(None)).otherwise(value)


def lenient_int(text: Column) -> Column:
    """Parse an int field; anything that is not a plain 32-bit integer gives 0."""
    return F.coalesce(parse_int(text), F.lit(0))


def lenient_double(text: Column) -> Column:
    """Parse a double field; anything that is not a Java floating literal gives 0.0."""
    return F.coalesce(parse_double(text), F.lit(0.0))
