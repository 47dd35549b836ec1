"""HTML-safe JSON lines against a direct character-by-character escaper."""

from __future__ import annotations

import json

from warbler.functions.json import export_json

_SHORT = {'"': '\\"', "\\": "\\\\", "\n": "\\n", "\r": "\\r", "\t": "\\t", "\b": "\\b", "\f": "\\f"}
_HTML = set("<>&='") | {"\u2028", "\u2029"}


def _escape(s: str) -> str:
    out = []
    for ch in s:
        if ch in _SHORT:
            out.append(_SHORT[ch])
        elif ord(ch) < 0x20 or ch in _HTML:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return '"' + "".join(out) + '"'


def _expected(row) -> str:
    tweet_id, text, user_id, user_name, language, ts = row
    return (
        f'{{"tweetId":{tweet_id},"text":{_escape(text)},"userId":{user_id},'
        f'"userName":{_escape(user_name)},"language":{_escape(language)},"timestampMs":{ts}}}'
    )


# Made-up tweet texts that exercise every escaping rule.
TEXTS = [
    "Rock & roll's <3 a=b",
    "quote \" backslash \\ slash /",
    "controls \x00 \x01 \x0b \x0e \x1f \x7f",
    "short \n \r \t \b \f",
    "literal \\u000B stays text",
    "separators \u2028 and \u2029",
    "accents ñáé, ¡hola! 😂",
    "",
]


def test_html_safe_lines_match_direct_escaping(spark):
    rows = [
        (995397243426541569 + i, text, 2**62 + i, f"name<{i}>", "en", 1526150000000 + i)
        for i, text in enumerate(TEXTS)
    ]
    df = spark.createDataFrame(
        rows,
        "tweet_id bigint, text string, user_id bigint, user_name string,"
        " language string, timestamp_ms bigint",
    )
    got = [r.json for r in df.select(export_json(html=True).alias("json")).collect()]
    assert got == [_expected(r) for r in rows]
    for line, row in zip(got, rows):
        assert json.loads(line)["text"] == row[1]
        assert json.loads(line)["tweetId"] == row[0]
