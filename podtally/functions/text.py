"""Column expressions for cleaning and quoting log text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, concat, lit, replace, when

# Spark reader options for CSV files whose only escape sequence is a doubled quote.
CSV_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def trimmed(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace. Spark's ``trim`` only removes spaces."""
    return btrim(text, lit(string.whitespace))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def parse_int32(text: Column) -> Column:
    """Parse a decimal integer with optional sign and surrounding whitespace; null if invalid."""
    return when(text.rlike(r"\A\s*+[+-]?+\d++\s*+\z"), text.try_cast("int"))


def format_as_integer(number: Column) -> Column:
    """Truncate a number toward zero and cast it to string, falling back to the original value."""
    truncated = number.try_cast("double").try_cast("long")
    return coalesce(truncated.cast("string"), number.cast("string"))


def quote_csv_field(text: Column) -> Column:
    """Quote and escape a CSV field only if it contains a comma, quote or line break."""
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)
