"""Reading the raw text labels of posts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a raw label before it is read.
_OUTER_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def trimmed(label: Column | str) -> Column:
    """The raw label without outer white space."""
    return F.regexp_replace(F.col(label) if isinstance(label, str) else label, _OUTER_SPACE, "")


def post_class(label: Column | str = "label") -> Column:
    """Class of a post from its raw label: '0' is 0 (genuine), '1' is 1 (bot).

    Anything else -- null, junk, decimals such as '1.0', other integers -- has
    no class and yields null, so it is never selected by a class filter.
    """
    t = trimmed(label)
    return F.when(t == "0", F.lit(0)).when(t == "1", F.lit(1)).cast("int")


def label_as_int(label: Column | str = "label") -> Column:
    """The integer a raw label spells, or null.

    Outer white space is removed; the rest must be an optionally signed whole
    number within 32-bit range.  '1.0', 'bot', '' and null give null.
    """
    t = trimmed(label)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int")).cast("int")


def label_is_invalid(label: Column | str = "label") -> Column:
    """True when a raw label is present but is not a whole number."""
    c = F.col(label) if isinstance(label, str) else label
    return c.isNotNull() & label_as_int(c).isNull()
