"""Text expressions for Arabic and Latin script."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arabic normalisation for matching: alef with madda or hamza maps to plain alef, and the elongation
# character (tatweel) and vowel marks are removed.
ALEF_VARIANTS = "آأإ"
PLAIN_ALEF = "ا"
TATWEEL_AND_VOWEL_MARKS = "".join(map(chr, (0x0640, *range(0x064B, 0x0653))))

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def fold(text: Column | str) -> Column:
    """Normalise case and Arabic spelling variants. Use for matching only, not for storage."""
    return F.translate(
        F.lower(text),
        ALEF_VARIANTS + TATWEEL_AND_VOWEL_MARKS,
        PLAIN_ALEF * len(ALEF_VARIANTS),
    )


def words(text: Column | str) -> Column:
    """Extract runs of letters, marks and digits without normalising them."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def tokens(text: Column | str) -> Column:
    """Normalise and tokenise the text; null for null input."""
    return words(fold(text))


def phrase(text: Column | str) -> Column:
    """Join the normalised tokens with single spaces so that spelling variants of a name compare equal."""
    return F.array_join(tokens(text), " ")


def word_count(text: Column | str) -> Column:
    """Compute the stored word count as spaces plus one. Empty text counts as one word; newlines are not delimiters."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "))) + 1


def digest(value: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash for use as a join or grouping key, to avoid shuffling long text."""
    return F.unhex(F.sha2(value, 256))


def distinct_names(names: Column | str) -> Column:
    """Deduplicate an array of names and drop nulls and empty strings. A null array becomes an empty array."""
    return F.coalesce(F.array_except(names, F.array(F.lit(""), F.lit(None))), F.array())
