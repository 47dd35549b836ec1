"""Column expressions for reading tweet JSON and writing tweet JSON.

Reading: every leaf of the read schema is a string. Spark keeps a number's digits
when it lands in a string field, so ids above 2^53 stay exact and quoted numbers
(``"id":"2055..."``) read the same as bare ones; ``try_cast`` then turns the text
into a ``bigint`` or null. A wrongly typed ``retweeted_status`` only nulls that
field, the rest of the line still parses.

Writing: Spark's JSON generator already escapes quotes, backslashes and control
characters. The HTML-safe form additionally writes ``< > & = '`` and U+2028/U+2029
as ``\\u`` escapes with lower-case hex digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# The keys of a raw tweet that the ingest reads; all other keys are ignored.
RAW_TWEET = StructType(
    [
        StructField("id", StringType()),
        StructField("text", StringType()),
        StructField(
            "user",
            StructType(
                [
                    StructField("id", StringType()),
                    StructField("name", StringType()),
                    StructField("followers_count", StringType()),
                ]
            ),
        ),
        StructField("lang", StringType()),
        StructField("timestamp_ms", StringType()),
        StructField(
            "retweeted_status",
            StructType(
                [
                    StructField("id", StringType()),
                    StructField("user", StructType([StructField("id", StringType())])),
                ]
            ),
        ),
    ]
)

# The same with the hashtags that the platform found in the text.
_HASHTAG = StructType([StructField("text", StringType())])
TWEET_WITH_HASHTAGS = StructType(
    [
        *RAW_TWEET.fields,
        StructField("entities", StructType([StructField("hashtags", ArrayType(_HASHTAG))])),
    ]
)

# The same with the tweet that a reply answers.
TWEET_WITH_PARENT = StructType([*RAW_TWEET.fields, StructField("in_reply_to_status_id", StringType())])

# The same with the whole profile of the user and of a retweeted author.
_PROFILE = StructType(
    [StructField(name, StringType()) for name in ("id", "name", "screen_name", "followers_count")]
)
TWEET_WITH_PROFILES = StructType(
    [
        StructField("id", StringType()),
        StructField("text", StringType()),
        StructField("user", _PROFILE),
        StructField("lang", StringType()),
        StructField("timestamp_ms", StringType()),
        StructField(
            "retweeted_status",
            StructType([StructField("id", StringType()), StructField("user", _PROFILE)]),
        ),
    ]
)

# Output keys of an exported tweet, in order, and the table column each one holds.
EXPORT_KEYS = (
    ("tweetId", "tweet_id"),
    ("text", "text"),
    ("userId", "user_id"),
    ("userName", "user_name"),
    ("language", "language"),
    ("timestampMs", "timestamp_ms"),
)

# Characters that the HTML-safe form writes as unicode escapes, with their escapes.
HTML_ESCAPES = (
    ("<", "\\u003c"),
    (">", "\\u003e"),
    ("&", "\\u0026"),
    ("=", "\\u003d"),
    ("'", "\\u0027"),
    ("\u2028", "\\u2028"),
    ("\u2029", "\\u2029"),
)

# Control characters whose \u escape contains hex letters: Spark writes them in
# upper case (\u000B), the HTML-safe form in lower case (\u000b).
_HEX_LETTER_CONTROLS = (0x0B, 0x0E, 0x0F, 0x1A, 0x1B, 0x1C, 0x1D, 0x1E, 0x1F)


def parse_tweet(value: Column | str, schema: StructType = RAW_TWEET) -> Column:
    """One raw line to a struct of ``schema``; blank, junk, cut-off or array lines
    give a struct of nulls (never an error)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.from_json(v, schema)


def as_long(text: Column) -> Column:
    """A bare or quoted decimal integer in signed 64-bit range, else null."""
    return text.try_cast("bigint")


def export_struct(prefix: str = "") -> Column:
    """The six tweet columns under their export keys, as one struct."""
    return F.struct(*[F.col(prefix + column).alias(key) for key, column in EXPORT_KEYS])


def html_safe(json_text: Column) -> Column:
    """Rewrite compact JSON text into the HTML-safe escaping."""
    out = json_text
    for char, escape in HTML_ESCAPES:
        out = F.replace(out, F.lit(char), F.lit(escape))
    for code in _HEX_LETTER_CONTROLS:
        upper = f"{code:04X}"
        # Only an escape that starts at an unescaped backslash is rewritten:
        # an even run of backslashes before it belongs to the text.
        out = F.regexp_replace(
            out, r"(?<!\\)((?:\\\\)*)\\u" + upper, r"$1\\u" + upper.lower()
        )
    return out


def export_json(html: bool = False) -> Column:
    """One compact JSON object per tweet with the export keys, in order."""
    text = F.to_json(export_struct())
    return html_safe(text) if html else text
