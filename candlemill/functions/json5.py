"""Parse hand-edited JSON5 objects with Spark's JSON parser.

Spark's parser rejects trailing commas and some keys, numbers and escapes, but accepts trailing
garbage and coerces any value to a string. The input is therefore rewritten token by token first,
and every string is prefixed with a marker that distinguishes it from a coerced value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MARK = "s"

_ESCAPE = r"\\(?:x\p{XDigit}{2}|u\p{XDigit}{4}|0(?!\d)|\r\n|[^xu\d])"
_STRING = rf"""(?:"(?:[^"\\\r\n]++|{_ESCAPE})*+"|'(?:[^'\\\r\n]++|{_ESCAPE})*+')"""
_QUOTED = r"""(?s:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_NAME_START = r"[\p{L}\p{Nl}$_]|\\u\p{XDigit}{4}"
_NAME_PART = r"[\p{Mn}\p{Mc}\p{Nd}\p{Pc}\x{200C}\x{200D}]"
_BARE_KEY = rf"((?:{_NAME_START})(?:{_NAME_START}|{_NAME_PART})*+) *+:"
_DECIMAL = r"(?:(?:0|[1-9]\d*+)(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_SCALAR = rf"true|false|[+-]?(?:Infinity|NaN|0[xX]\p{{XDigit}}++|{_DECIMAL})"
_WHITESPACE_OR_COMMENT = (
    r"(?:[\s\p{Z}\x{FEFF}]|//[^\r\n\x{2028}\x{2029}]*+|/\*[\s\S]*?\*/)++"
)
_TOKEN = rf"(?s){_STRING}|{_BARE_KEY}|null|{_SCALAR}|[{{\[] *+,|, *+[}}\]]|[^ ]"

# Rewrites for escapes that JSON does not support. Escaped backslashes are replaced first, so every
# remaining backslash starts an escape sequence.
_ESCAPE_REWRITES = (
    (r"\\\\", r"\\u005c"),
    (r"\\x", r"\\u00"),
    (r"\\v", r"\\u000b"),
    (r"\\0", r"\\u0000"),
    (r"\\(?:\r\n|[\r\n\x{2028}\x{2029}])", ""),
)

_READER_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedControlChars": "true",
    "allowBackslashEscapingAnyCharacter": "true",
}


def parse_value(text: Column) -> Column:
    """Parse JSON5 text for `object_members` and `as_text`; return null if it is malformed."""
    stripped = F.regexp_replace(text, f"({_QUOTED})|{_WHITESPACE_OR_COMMENT}", "$1 ")
    json = F.array_join(
        F.transform(F.regexp_extract_all(stripped, F.lit(_TOKEN), 0), _token_to_json),
        " ",
    )
    for escape, replacement in _ESCAPE_REWRITES:
        json = F.regexp_replace(json, escape, replacement)
    # The unprefixed "end" sentinel is at index 1 only if exactly one valid value precedes it.
    elements = F.from_json(
        F.concat(F.lit("["), json, F.lit(', "end"]')), "array<string>", _READER_OPTIONS
    )
    return F.when(F.get(elements, 1) == "end", F.get(elements, 0))


def object_members(value: Column) -> Column:
    """Parse an object into a map, keeping duplicate keys in source order; null for other values."""
    return F.from_json(F.when(value.startswith("{"), value), "map<string, string>")


def as_text(value: Column) -> Column:
    """Return a key or string without its marker prefix, or null for other values."""
    return F.when(value.startswith(_MARK), F.substr(value, F.lit(len(_MARK) + 1)))


def _token_to_json(token: Column) -> Column:
    def matches(pattern: str) -> Column:
        return token.rlike(rf"^(?:{pattern})\z")

    return (
        F.when(matches(_STRING), F.regexp_replace(token, "^.", f"$0{_MARK}"))
        .when(matches(_BARE_KEY), F.regexp_replace(token, _BARE_KEY, f'"{_MARK}$1":'))
        .when(matches(_SCALAR), "0")
        .when(matches(r", *+[}\]]"), F.right(token, F.lit(1)))
        .when(matches(r"null|[{}\[\]:,]"), token)
        .otherwise("?")
    )
