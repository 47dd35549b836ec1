"""Column expressions for text: normalising, word splitting, tokens and bigrams.

Every function here returns a ``Column`` built from Spark's own expressions, so it
runs inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000 to U+0020 (control characters and the space): the set that
# Java's String.trim removes from both ends of a string.
TRIMMED_CHARS = "".join(chr(code) for code in range(0x21))

# Token separators for bigrams: runs of ASCII punctuation (the POSIX \p{Punct} class,
# the 32 characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~) or ASCII white space
# (space, tab, line feed, vertical tab, form feed, carriage return).
TOKEN_SEPARATORS = r"[\p{Punct}\s]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(c: Column | str) -> Column:
    """Strip characters at or below U+0020 from both ends, then lower-case.

    Accents, punctuation and inner white space stay. Spark's ``trim`` only removes
    spaces, so the character set is passed explicitly to ``btrim``.
    """
    return F.lower(F.btrim(_col(c), F.lit(TRIMMED_CHARS)))


def space_split(c: Column | str) -> Column:
    """Split at every single space, keeping inner empties and dropping trailing ones.

    ``"a  b "`` gives ``["a", "", "b"]``, an empty line gives ``[""]`` and an
    all-space line gives ``[]``. Tabs do not split.
    """
    value = _col(c)
    without_trailing = F.rtrim(value, F.lit(" "))
    return (
        F.when(value == F.lit(""), F.array(F.lit("")))
        .when(without_trailing == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(without_trailing, " ", -1))
    )


def words(c: Column | str) -> Column:
    """The normalised words of a line: ``space_split`` then ``normalize`` each piece."""
    return F.transform(space_split(c), normalize)


def tokens(c: Column | str) -> Column:
    """Split at runs of ASCII punctuation or white space and drop empty pieces.

    A text that is empty or only separators gives an empty array, never null
    (for a non-null input).
    """
    return F.array_remove(F.split(_col(c), TOKEN_SEPARATORS, -1), "")


def bigrams(token_array: Column | str) -> Column:
    """Each adjacent pair of tokens joined by one space; fewer than two tokens give []."""
    t = _col(token_array)
    pairs = F.greatest(F.size(t) - 1, F.lit(0))
    return F.zip_with(
        F.slice(t, 1, pairs),
        F.slice(t, 2, pairs),
        lambda first, second: F.concat(first, F.lit(" "), second),
    )
