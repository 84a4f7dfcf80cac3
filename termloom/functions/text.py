"""Parse and normalize user-entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, regexp_extract, regexp_replace, trim, when

# The lookbehind keeps matching linear on long runs of internal whitespace.
_OUTER_WHITESPACE_PATTERN = (
    r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
)
_STANDALONE_YEAR_PATTERN = r"(?<![\p{L}\p{N}_])[0-9]{4}(?![\p{L}\p{N}_])"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def extract_first_year(text: Column) -> Column:
    """Extract the first standalone four-digit number, or return null if there is none."""
    return regexp_extract(text, _STANDALONE_YEAR_PATTERN, 0).try_cast("int")


def parse_class_size(text: Column) -> Column:
    """Parse an integer of one to nine digits with optional surrounding spaces, or return null."""
    return when(text.rlike(r"\A *[0-9]{1,9} *\z"), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal such as ``12``, ``-0.5`` or ``3.75``, or return null."""
    return when(
        text.rlike(r"\A-?[0-9]{1,9}(\.[0-9]{1,2})?\z"), text.try_cast("decimal(11,2)")
    )


def name_key(name: Column) -> Column:
    """Build a matching key for a name by normalizing case and whitespace."""
    return lower(trim(regexp_replace(name, r"[ \t\r\n\u00a0]+", " ")))


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
