"""Column helpers for post and article text.

Every helper returns a native Spark expression, so it stays inside
whole-stage code generation and works the same on batch and streaming
DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped as white space: the Unicode White_Space property plus the
# information separators U+001C to U+001F (what Python's str.strip removes).
WS_CHARS = (
    r"\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WS = f"[{WS_CHARS}]"
NON_WS = f"[^{WS_CHARS}]"

# A link written in text: the scheme and the run of non-white-space after it.
LINK_PATTERN = f"https?://{NON_WS}+"

# Sentinel hashtag for posts that carry none.
NO_TAGS = "no tags"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(col_(c), f"^{WS}+|{WS}+$", "")


def nonempty(c: Column | str) -> Column:
    """Null for null or empty strings, the value otherwise."""
    c = col_(c)
    return F.when(c != "", c)


def pick_text(*candidates: Column | str) -> Column:
    """First non-empty candidate, with CR and LF deleted and the ends stripped.

    Never null: with no usable candidate the result is the empty string.
    Deleting (not replacing) line breaks fuses words on adjacent lines.
    """
    chosen = F.coalesce(*[nonempty(c) for c in candidates], F.lit(""))
    return strip_ws(F.regexp_replace(chosen, "[\r\n]", ""))


def strip_markup(c: Column | str) -> Column:
    """Delete every ``<...>`` span, e.g. the anchor around a client name."""
    return F.regexp_replace(col_(c), "<[^>]*>", "")


def remove_links(c: Column | str) -> Column:
    """Delete http(s) links together with the non-white-space run after them."""
    return F.regexp_replace(col_(c), f"https?://{NON_WS}*", "")


def found_links(c: Column | str) -> Column:
    """Array of http(s) links written in the text, in order."""
    return F.regexp_extract_all(col_(c), F.lit(f"({LINK_PATTERN})"), 1)


def hashtags(c: Column | str) -> Column:
    """Hashtag tokens of a text, in order, repeats kept.

    LF becomes a space and CR is deleted, then the text is split on single
    spaces; every piece that contains ``#`` is a hashtag, kept exactly.
    """
    flat = F.regexp_replace(F.regexp_replace(col_(c), "\n", " "), "\r", "")
    return F.filter(F.split(flat, " "), lambda t: t.contains("#"))


def keyword_normal(c: Column | str) -> Column:
    """Text as the keyword matcher sees it: no ``#`` or ``@``, lower case, padded."""
    return F.concat(F.lit(" "), F.lower(F.regexp_replace(col_(c), "[#@]", "")), F.lit(" "))


def letter_tokens(c: Column | str) -> Column:
    """Maximal runs of Unicode letters, lower-cased."""
    return F.transform(F.regexp_extract_all(col_(c), F.lit(r"(\p{L}+)"), 1), lambda t: F.lower(t))


def word_tokens(c: Column | str) -> Column:
    """Maximal runs of two or more word characters, lower-cased."""
    return F.transform(
        F.regexp_extract_all(col_(c), F.lit(r"([\p{L}\p{Nd}_][\p{L}\p{Nd}_]+)"), 1),
        lambda t: F.lower(t),
    )


def ascii_alnum_tokens(c: Column | str) -> Column:
    """Maximal runs of ASCII letters and digits, lower-cased after extraction."""
    return F.transform(F.regexp_extract_all(col_(c), F.lit("([A-Za-z0-9]+)"), 1), lambda t: F.lower(t))


def adjacent_pairs(tokens: Column) -> Column:
    """Each adjacent pair of an array joined by one space (empty for < 2 items)."""
    n = F.size(tokens)
    return F.when(
        n >= 2,
        F.zip_with(
            F.slice(tokens, 1, n - 1),
            F.slice(tokens, 2, n - 1),
            lambda a, b: F.concat_ws(" ", a, b),
        ),
    ).otherwise(F.array().cast("array<string>"))


def sha256_hex(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes."""
    return F.sha2(col_(c), 256)


def java_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in s)


def trie_pattern(names: list[str]) -> str:
    """One regex matching any of ``names``, shaped as a prefix tree.

    At each position the regex walks shared prefixes instead of trying every
    name; optional tails are greedy, so the longest name is tried first and a
    shorter one only when the longer fails (the same result as an alternation
    ordered longest first).
    """
    trie: dict = {}
    for name in names:
        node = trie
        for ch in name:
            node = node.setdefault(ch, {})
        node[""] = True

    def build(node: dict) -> str:
        end = "" in node
        branches = [java_quote(ch) + build(child) for ch, child in sorted(node.items()) if ch != ""]
        if not branches:
            return ""
        body = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
        return f"(?:{body})?" if end else body

    return build(trie) if trie else "(?!)"
