"""Column expressions for text processing."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, greatest, lit, size, transform, translate


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def word_windows(words: Column, n: Column | int) -> Column:
    """Return space-joined word n-grams. `words` must be a column reference or a bound variable."""
    first_words = F.slice(words, 1, greatest(size(words) - n + 1, lit(0)))
    return transform(first_words, lambda _, i: concat_ws(" ", F.slice(words, i + 1, n)))
