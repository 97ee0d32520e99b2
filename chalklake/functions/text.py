"""Column expressions for cleaning and parsing strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    sort_array,
    substring,
    substring_index,
    trim,
    upper,
)

from chalklake.schema import INDICATOR_CODE, UNKNOWN

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# When normalizing a header, word separators become underscores and the release year is removed.
WORD_SEPARATORS = " /-"
RELEASE_TOKENS = ("2025",)

# Matches a dotted indicator code at the start of an uppercase string.
LEADING_CODE = r"\A([A-Z](?:\.[0-9]++)++)\.?(?![0-9A-Z])"


def quoted(name: str) -> str:
    """Quote and escape a column name that may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col(quoted(name))


def fold(text: Column | str) -> Column:
    """Lowercase and trim spaces. Tabs and non-breaking spaces are preserved."""
    return lower(trim(text))


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def or_unknown(text: Column | str, sentinel: str = UNKNOWN) -> Column:
    """Replace null or empty strings with `sentinel`."""
    return coalesce(empty_to_null(text), lit(sentinel))


def clean(text: Column | str) -> Column:
    """Normalize a raw value for Silver: trim, lowercase, and replace null or empty strings with `UNKNOWN`."""
    return or_unknown(fold(text))


def strip(text: Column | str) -> Column:
    """Strip all leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def first_word(text: Column | str) -> Column:
    """Return the text before the first space, or the whole string if it has none. Newlines are not delimiters."""
    return substring_index(text, " ", 1)


def leading_code(text: Column | str) -> Column:
    """Extract a valid leading indicator code (case-insensitive, followed by any separator), or null if there is none."""
    return empty_to_null(regexp_extract(upper(text), LEADING_CODE, 1))


def dimension(code: Column | str = INDICATOR_CODE) -> Column:
    """Return an indicator's dimension, which is the first letter of its code."""
    return substring(code, 1, 1)


def join_sorted(values: Column | str) -> Column:
    """Sort an array by code point and join it into a pipe-delimited string."""
    return array_join(sort_array(values), "|")


def heading_to_column_name(
    heading: Column | str, drop_tokens: Sequence[str] = RELEASE_TOKENS
) -> Column:
    """The column name for a heading: 'Label Capaian 2025' gives 'label_capaian'."""
    name = lower(heading)
    for separator in WORD_SEPARATORS:
        name = replace(name, lit(separator), lit("_"))
    for token in drop_tokens:
        name = replace(name, lit(token))
    return btrim(name, lit("_"))
