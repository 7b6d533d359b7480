"""Cleaning and tokenization of scraped menu text.

Patterns use ``(?U)`` because Java's ``\\s`` and ``\\d`` match only ASCII by default, and menus
contain non-breaking spaces and non-ASCII digits. All patterns run in linear time, since a menu can
be an entire web page.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    substr,
    substring,
    trim,
    unhex,
    upper,
)

# Patterns removed during cleaning, in the order they are applied.
LINK = r"http\S+"
BRACKETED_NOTE = r"\s*\([^)]*\)"
SPECIAL_CHARACTER = r"[^a-zA-ZäÄöÖåÅ\d]"

# Words that a restaurant repeats on every menu and that would dominate its word cloud.
DOMAIN_STOP_WORDS = ("sulo", "brgr", "burger", "salaattipöytä")

# The Finnish alphabet. Java matches listed letters with one table lookup, twice as fast as ranges.
_ALPHABET = "abcdefghijklmnopqrstuvwxyzåäö"

# Special characters that lowercasing would convert to Finnish letters.
_UPPERCASE_LOOKALIKES = (
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}\N{ANGSTROM SIGN}"
)

# An alphanumeric sequence containing at least one letter.
_TOKEN = rf"(?U)(?<!\d)\d*[{_ALPHABET}][{_ALPHABET}\d]*"


def strip_links(text: Column | str) -> Column:
    """Remove URLs, matching from ``http`` to the next whitespace."""
    return regexp_replace(text, f"(?U){LINK}", "")


def strip_notes(text: Column | str) -> Column:
    """Replace each parenthesized note (with leading whitespace) or unclosed ``(`` with a space.

    After an unclosed parenthesis, the remaining text is captured as group 1 and reinserted. This
    ends the search and avoids rescanning to the end of the text from every later parenthesis.
    """
    pattern = rf"(?U)(?![{_ALPHABET}])(?:(?<!\s){BRACKETED_NOTE}|\(([^)]*))"
    return regexp_replace(text, pattern, " $1")


def replace_special_characters(text: Column | str) -> Column:
    """Replace each character that is neither a Finnish letter nor a digit with a space."""
    return regexp_replace(text, f"(?U)(?![{_ALPHABET} ]){SPECIAL_CHARACTER}", " ")


def cleaning_stages(text: Column | str) -> dict[str, Column]:
    """Return the text after each step of ``clean_text``, in order."""
    without_links = strip_links(text)
    cleaned = replace_special_characters(strip_notes(without_links))
    return {"links": without_links, "characters": cleaned, "lower": lower(cleaned)}


def clean_text(text: Column | str) -> Column:
    """Remove links, notes and special characters, then lowercase. Spaces are not collapsed."""
    return cleaning_stages(text)["lower"]


def tokenize(text: Column | str) -> Column:
    """Return the non-numeric tokens of ``clean_text``, in order.

    Spacing doesn't affect the tokens, so they are extracted directly from the text. This is much
    cheaper than cleaning and then splitting it.
    """
    text = regexp_replace(strip_links(text), r"\((?:[^)]*\)|([^)]*))", " $1")
    for character in _UPPERCASE_LOOKALIKES:
        text = replace(text, lit(character), lit(" "))
    return regexp_extract_all(lower(text), lit(_TOKEN), 0)


def clean_words(text: Column | str) -> Column:
    """Split the text on whitespace and remove special characters from each word."""
    word_chars = rf"{_ALPHABET}{_ALPHABET.upper()}\d"
    stripped = regexp_replace(text, rf"(?U)(?![{_ALPHABET} ])[^{word_chars}\s]+", "")
    return regexp_extract_all(stripped, lit(f"(?U)[{word_chars}]+"), 0)


def is_content_word(
    word: Column, stop_words: Sequence[str] = DOMAIN_STOP_WORDS
) -> Column:
    """Return whether a lemma is neither blank nor a stop word."""
    return (trim(word) != "") & ~word.isin(list(stop_words))


def digest(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest, to avoid shuffling long texts only to compare them."""
    return unhex(sha2(text, 256))


def chart_title(prefix: str, name: Column | str) -> Column:
    """Return ``prefix`` plus the name with only its first character uppercase (not ``initcap``)."""
    first = substring(name, 1, 1)
    rest = substr(name, lit(2))
    return concat(lit(prefix), upper(first), lower(rest))


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, then collapse and trim its whitespace."""
    return trim(regexp_replace(lower(name), r"(?U)\s+", " "))
