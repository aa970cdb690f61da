"""String expressions: whitespace handling, truncation, file suffixes, base64 decoding and tokenization."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablework.functions.numbers import as_column

_SURROUNDING_WHITESPACE = r"(?U)^\s++|(?<!\s)\s++\z"
_BASE64 = r"^[A-Za-z0-9+/]*+={0,2}\z"
_COMBINING_MARKS = r"\p{M}+"
_WORD = r"[\p{IsAlphabetic}\p{IsDigit}]+"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes spaces."""
    return F.regexp_replace(text, _SURROUNDING_WHITESPACE, "")


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return F.coalesce(~as_column(text).rlike(r"(?U)\S"), F.lit(True))


def truncate_text(text: Column | str, length: int) -> Column:
    """Truncate the text to ``length`` code points, appending an ellipsis if it was longer."""
    text = as_column(text)
    return F.when(
        F.length(text) > length, F.concat(text.substr(1, length), F.lit("…"))
    ).otherwise(text)


def has_suffix(name: Column | str, suffixes: Iterable[str]) -> Column:
    """Check whether the name ends with any of the ASCII suffixes, ignoring case."""
    return as_column(name).rlike(rf"(?i)(?:{'|'.join(map(re.escape, suffixes))})\z")


def decode_base64(text: Column | str) -> Column:
    """Decode standard, padded base64. Any other input, including text with line breaks, yields null."""
    text = as_column(text)
    is_valid = (F.octet_length(text) % 4 == 0) & text.rlike(_BASE64)
    return F.unbase64(F.when(is_valid, text))


def contains_flags(text: Column | str, substrings: Iterable[str]) -> Column:
    """Return an array of 0/1 flags indicating which substrings the text contains. Null text yields all zeros."""
    text = F.coalesce(text, F.lit(""))
    return F.array(*[text.contains(substring).cast("int") for substring in substrings])


def normalize_text(text: Column | str) -> Column:
    """Expand ligatures and other compatibility forms (NFKD), strip accents and lowercase. Null becomes empty text."""
    # Spark has no NFKD function, but it bundles ICU, whose normalizer keeps the work in the JVM.
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    compat = F.lit(True)
    text = F.coalesce(text, F.lit(""))
    unaccented = F.regexp_replace(
        F.java_method(normalizer, F.lit("decompose"), text, compat),
        _COMBINING_MARKS,
        "",
    )
    return F.lower(
        F.when(F.octet_length(text) == F.length(text), text).otherwise(unaccented)
    )


def tokenize(text: Column | str) -> Column:
    """Extract tokens in order, where a token is a maximal run of alphabetic characters and decimal digits."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)
