"""String functions for article titles, place names and URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorsight.functions.columns import column

# The characters with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Replacements that convert form encoding, which Spark implements, to URL path encoding.
_FORM_TO_PATH = {"+": "%20", "*": "%2A", "%7E": "~"}


def strip_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def percent_encode(text: Column | str) -> Column:
    """Percent-encode text as a URL path segment, leaving only ASCII letters, digits and ``-_.~`` unescaped."""
    encoded = F.url_encode(text)
    for form_token, path_token in _FORM_TO_PATH.items():
        encoded = F.replace(encoded, F.lit(form_token), F.lit(path_token))
    return encoded


def percent_decode(text: Column | str) -> Column:
    """Decode percent escapes once. Text with a malformed escape or invalid UTF-8 is returned unchanged."""
    text = column(text)
    escaped = F.replace(text, F.lit("+"), F.lit("%2B"))
    # Spark decodes invalid bytes to U+FFFD, so any U+FFFD not in the input (literal or escaped) means invalid UTF-8.
    has_invalid_utf8 = F.try_url_decode(
        F.regexp_replace(escaped, "(?i)%EF%BF%BD|\ufffd", "_")
    ).contains("\ufffd")
    is_decodable = (
        text.contains("%") & ~text.rlike("%(?![0-9A-Fa-f]{2})") & ~has_invalid_utf8
    )
    return F.when(is_decodable, F.try_url_decode(escaped)).otherwise(text)


def is_ascii(text: Column | str) -> Column:
    """Check whether text contains only single-byte characters."""
    return F.octet_length(text) == F.length(text)


def compose_unicode(text: Column | str) -> Column:
    """Normalize text to Unicode NFC using Spark's bundled ICU library. The call is skipped for ASCII text."""
    text = column(text)
    normalized = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(~is_ascii(text), normalized).otherwise(text)


def capitalise_ascii(text: Column | str) -> Column:
    """Uppercase the first character if it is an ASCII letter."""
    text = column(text)
    first_char = text.substr(1, 1)
    return F.when(
        first_char.between("a", "z"),
        F.concat(F.upper(first_char), F.substr(text, F.lit(2))),
    ).otherwise(text)


def is_plain_title(title: Column) -> Column:
    """Cheaply check for the common case: an ASCII title with no escapes, outer underscores or lowercase initial."""
    # The underscore and lowercase letters sort after all uppercase letters and digits.
    return (title < "_") & ~title.endswith("_") & ~title.contains("%") & is_ascii(title)


def region_title(place: Column | str) -> Column:
    """Extract the article title for a place's region: ``12 km N of Town, Some Region`` becomes ``Some_Region``."""
    return F.replace(F.trim(F.substring_index(place, ",", -1)), F.lit(" "), F.lit("_"))


def to_sql_literal(text: str) -> str:
    """Quote text as a Spark SQL literal, for statements that cannot be parameterized, such as view definitions."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
