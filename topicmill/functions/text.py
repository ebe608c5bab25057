"""Column expressions that clean post text.

Every function here maps a Column to a Column and stays inside the JVM
(regular expressions, ``split``, higher-order ``filter``), so the whole
cleaning chain runs under whole-stage code generation without any Python
round trip.  The order in which :func:`normalize_text` applies the steps
matters and is part of the cleaning definition: links, then mentions,
then lower case, then punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A short link: lower-case "http", any number of "s", "://", a host of ASCII
# letters, digits and dots, a slash and the first run of ASCII letters and
# digits of the path.  Matching is case-sensitive on purpose.
URL_PATTERN = r"https*://[A-Za-z0-9.]+/[A-Za-z0-9]+"

# A mention: one whitespace character (Unicode spaces, the information
# separators U+001C..U+001F and U+0085 included), "@", then Unicode letters,
# digits, "_" or "-".  The whitespace character goes with the mention.
MENTION_PATTERN = r"[\s\p{Z}\x0B\x1C-\x1F\x85]@[\p{L}\p{N}_-]+"

# The 32 ASCII punctuation characters (Java's POSIX \p{Punct} class).
PUNCT_PATTERN = r"\p{Punct}"

# Token separators: space, tab, line feed, vertical tab, form feed, carriage
# return.  No-break and other Unicode spaces do not split tokens.
SEPARATOR_CLASS = r"[ \t\n\x0B\f\r]"

# Content tokens have at least this many code points.
MIN_TOKEN_LENGTH = 5


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_urls(text) -> Column:
    """Delete short links (scheme, host and first path segment)."""
    return F.regexp_replace(_col(text), URL_PATTERN, "")


def strip_mentions(text) -> Column:
    """Delete @mentions that follow a whitespace character, with that character."""
    return F.regexp_replace(_col(text), MENTION_PATTERN, "")


def lowercase(text) -> Column:
    """Unicode lower case, independent of locale."""
    return F.collate(F.lower(F.collate(_col(text), "UNICODE")), "UTF8_BINARY")


def strip_punctuation(text) -> Column:
    """Delete ASCII punctuation without inserting spaces."""
    return F.regexp_replace(_col(text), PUNCT_PATTERN, "")


def normalize_text(text) -> Column:
    """Links, mentions, lower case, punctuation: in that order."""
    return strip_punctuation(lowercase(strip_mentions(strip_urls(text))))


def tokenize(text) -> Column:
    """Lower-case and split at every single separator character.

    Empty tokens at the start and in the middle are kept and trailing empty
    tokens are dropped, so ``""`` gives ``[""]`` and a string made only of
    separators gives ``[]``.  The text is split once and trailing empty
    pieces are cut off the array, so the text expression is evaluated once.
    """
    pieces = F.split(lowercase(text), SEPARATOR_CLASS, -1)
    return F.when(F.size(pieces) == 1, pieces).otherwise(drop_trailing_empty(pieces))


def drop_trailing_empty(pieces) -> Column:
    """An array without its trailing empty strings."""
    a = _col(pieces)
    # 1-based position, counted from the end, of the last non-empty piece.
    last = F.array_position(F.transform(F.reverse(a), lambda x: x != ""), True)
    return F.when(last == 0, F.array().cast("array<string>")).otherwise(
        F.slice(a, 1, F.size(a) - last + 1))


def keep_content_tokens(tokens, min_length: int = MIN_TOKEN_LENGTH) -> Column:
    """Keep tokens of at least ``min_length`` code points not led by a decimal digit."""
    return F.filter(
        _col(tokens),
        lambda t: (F.length(t) >= min_length) & ~t.rlike(r"^\p{Nd}"),
    )


def format_array(tokens) -> Column:
    """Render ``[a,b,c]``; an empty or null list gives null."""
    a = _col(tokens)
    return F.when(F.size(a) > 0, F.concat(F.lit("["), F.array_join(a, ","), F.lit("]")))


def split_words(text) -> Column:
    """Lower-case words split at every character that is not a letter or digit.

    Used to match tracked keywords as whole words.
    """
    return F.split(lowercase(text), r"[^\p{L}\p{Nd}]+", -1)
