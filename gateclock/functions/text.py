"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gateclock.functions.columns import ColumnOrName, as_column

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; the built-in `trim` leaves tabs and non-breaking spaces.

    Trimming by a set of characters costs several times as much as reading the column. Nearly all values begin and end
    with a visible ASCII character, so a fast path returns those unchanged.
    """
    text = as_column(text)
    last_byte = F.substr(text.cast("binary"), F.lit(-1))
    is_unpadded = text.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    return F.when(is_unpadded, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def has_text(text: ColumnOrName) -> Column:
    """Return a filter predicate that excludes null and empty strings."""
    return as_column(text) != ""
