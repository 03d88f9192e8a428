"""Text cleaning, counting and tokenizing expressions.

All functions return Spark Columns built from built-in SQL functions, so they
run inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mis-decoded byte sequences deleted from post texts, in the order they are
# deleted.  The order matters: '_„Ž' and '_„ñ' go before their prefix '_„',
# and all go before punctuation removal, which would delete the '_'.
ARTIFACTS: tuple[str, ...] = ("_„Ž", "_„ñ", "_ã_", "_„", "Ã±", "ñ", "ð")

# The 29 ASCII punctuation marks deleted from post texts; '#', '@' and the
# apostrophe are kept because they carry hashtags, mentions and contractions.
PUNCTUATION = "!\"$%&()*+,-./:;<=>?[\\]^_`{|}~"

# The six ASCII white-space characters that separate tokens (Java's \s).
SEPARATOR_CLASS = r"[ \t\n\r\f\x0B]"
SEPARATOR_RUN = SEPARATOR_CLASS + "+"

# Unicode white space (includes the no-break space), for word counts.
_UNICODE_SPACE_RUN = r"(?U)\s+"
_UNICODE_WORD = r"(?U)\S+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_artifacts(text: Column | str, artifacts: Sequence[str] = ARTIFACTS) -> Column:
    """Delete each artifact sequence everywhere, one after the other."""
    out = _col(text)
    for seq in artifacts:
        out = F.replace(out, F.lit(seq), F.lit(""))
    return out


def strip_punctuation(text: Column | str, marks: str = PUNCTUATION) -> Column:
    """Delete every listed punctuation character; nothing is put in its place."""
    return F.translate(_col(text), marks, "")


def clean_text(text: Column | str, artifacts: Sequence[str] = ARTIFACTS) -> Column:
    """Artifacts, then punctuation, then lower case (full Unicode rules)."""
    return F.lower(strip_punctuation(strip_artifacts(text, artifacts)))


def squeeze_space(text: Column | str) -> Column:
    """Replace each run of Unicode white space by one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(text), _UNICODE_SPACE_RUN, " "))


def word_count(text: Column | str) -> Column:
    """Maximal runs of characters that are not Unicode white space."""
    return F.regexp_count(_col(text), F.lit(_UNICODE_WORD)).cast("int")


def char_count(text: Column | str, ch: str) -> Column:
    """Occurrences of one character ('#' for hashtags, '@' for mentions)."""
    c = _col(text)
    return (F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))).cast("int")


def tokens_whitespace(text: Column | str) -> Column:
    """Lower-case, split at runs of ASCII white space, drop empty pieces.

    Equivalent to Spark ML's ``RegexTokenizer`` with its default pattern.
    """
    return F.array_remove(F.split(F.lower(_col(text)), SEPARATOR_RUN, -1), "")


def tokens_simple(text: Column | str) -> Column:
    """Lower-case and split at every single ASCII white-space character.

    Empty pieces between or before separators are kept; trailing empty pieces
    are dropped, and an empty text gives one empty token -- the behaviour of
    Spark ML's ``Tokenizer`` (Java ``String.split``).
    """
    low = F.lower(_col(text))
    body = F.regexp_replace(low, SEPARATOR_RUN + r"\z", "")
    return (
        F.when(low == "", F.array(F.lit("")))
        .when(body == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, SEPARATOR_CLASS, -1))
    )


def tokens_nonword(text: Column | str) -> Column:
    """Lower-case and split at every character outside [A-Za-z0-9_]."""
    return F.array_remove(F.split(F.lower(_col(text)), r"[^A-Za-z0-9_]", -1), "")


def tokens_match(text: Column | str) -> Column:
    """Maximal runs of ASCII letters, digits and underscores, lower-cased."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(r"([A-Za-z0-9_]+)"), 1)


def tokens_unicode_words(text: Column | str) -> Column:
    """Runs of two or more Unicode letters, digits or underscores, lower-cased."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(r"([\p{L}\p{N}_]{2,})"), 1)


def hashtags(text: Column | str) -> Column:
    """Distinct hashtags in lower case: runs of letters, digits and underscores right after a '#'."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"#([\p{L}\p{Nd}_]+)"), 1), F.lower))
