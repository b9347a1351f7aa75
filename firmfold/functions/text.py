"""Unicode-aware cleaning of company names and country codes, as built-in expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: the control characters that separate text, and the Unicode separators.
WHITE_SPACE = (
    "\x09\x0a\x0b\x0c\x0d\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680\u2000\u2001\u2002\u2003"
    "\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Regular expression classes. Java's own \w and \s know only ASCII and would erase other scripts.
SPACE_CLASS = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"
WORD_CLASS = r"\p{L}\p{N}_"


def null_to_empty(text: Column | str) -> Column:
    """The value as text, with null as the empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit(""))


def strip(text: Column | str) -> Column:
    """Remove white space of any kind from both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_name(raw: Column | str) -> Column:
    """Lower-case, keep only letters, numbers, underscores and white space, and strip."""
    return strip(
        F.regexp_replace(
            F.lower(null_to_empty(raw)), f"[^{WORD_CLASS}{SPACE_CLASS}]", ""
        )
    )


def has_name(raw: Column | str) -> Column:
    """Whether ``clean_name`` leaves anything. Cheaper, since it stops at the first letter."""
    return F.lower(null_to_empty(raw)).rlike(f"[{WORD_CLASS}]")


def clean_country(raw: Column | str) -> Column:
    """Upper-case and strip. The shape of the code is not checked."""
    return strip(F.upper(null_to_empty(raw)))


def prefix(text: Column | str, length: Column | int) -> Column:
    """The first ``length`` code points; a shorter text is its own prefix."""
    return F.substring(text, 1, length)


def distinct_words(text: Column | str) -> Column:
    """The distinct words of a text, a word being a longest run without white space."""
    return F.array_distinct(F.array_remove(F.split(text, f"[{SPACE_CLASS}]"), ""))
