"""Column expressions for tagged text: paragraph patterns, byte cuts, cleaning."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Paragraph patterns for Java's regex engine.
# REGEX_PARAGRAPH: either-case <p>...</p>, shortest body, '.' stops only at a
# line feed (flag d), so carriage returns may sit inside a body.
REGEX_PARAGRAPH = r"(?id)<p>(.*?)</p>"
# LITERAL_PARAGRAPH: the literal tag search. The lower-case opener wins while
# any lower-case opener remains; <P> opens only after the last <p>. Closers
# follow the same rule. Bodies may span lines.
LITERAL_PARAGRAPH = r"(?s)(?:<p>|<P>(?!.*<p>))(.*?)(?:</p>|</P>(?!.*</p>))"
# For text without any upper-case tag the literal search is exactly this
# lazy match, which avoids the look-ahead scans.
LOWER_PARAGRAPH = r"(?s)<p>(.*?)</p>"


# Characters that can mark the upper-case tags in force (those past the last
# lower-case tag of their kind): Unicode noncharacters. The first that a text does
# not hold is used; a text that holds all of them falls back to LITERAL_PARAGRAPH.
MARKS = [chr(c) for c in range(0xFDD0, 0xFDF0)]
_BIG = 2_147_483_647


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _has_upper_tag(text: Column) -> Column:
    return F.contains(text, F.lit("<P>")) | F.contains(text, F.lit("</P>"))


def _last_start(text: Column, tag: str | Column) -> Column:
    """1-based start of the last occurrence of ``tag`` (0 if none)."""
    tag = F.lit(tag) if isinstance(tag, str) else tag
    r = F.position(F.reverse(tag), F.reverse(text))
    return F.when(r > 0, F.length(text) - r - F.length(tag) + 2).otherwise(F.lit(0))


def _mark_after(text: Column, lower: str, upper: str, mark: Column) -> Column:
    """``text`` with the upper-case tags after the last lower-case one opened by
    ``mark`` instead of ``<``; the length stays the same."""
    return _let(_last_start(text, lower), lambda cut: F.concat(
        F.substring(text, F.lit(1), cut),
        F.replace(F.substring(text, cut + 1, F.lit(_BIG)), F.lit(upper), F.concat(mark, F.lit(upper[1:])))))


def _closed_part(text: Column, *closers: str | Column) -> Column:
    """``text`` up to its last closing tag, each of four characters. Openers after it
    match nothing, but each would have the rest of the text searched."""
    last = [_last_start(text, closer) + 3 for closer in closers]
    return F.substring(text, F.lit(1), F.greatest(*last) if len(last) > 1 else last[0])


def _literal_search(text: Column, search: Callable[[Column, Column], Column],
                    finish: Callable[[Column, Column], Column]) -> Column:
    """Apply ``search`` (text, pattern) so that it finds the literal search's
    paragraphs in one pass. The lazy match over marked text does so, where the
    look-ahead form rescans the rest of the text at each upper-case tag."""
    lower = search(_closed_part(text, "</p>"), F.lit(LOWER_PARAGRAPH))

    def marked(mark: Column) -> Column:
        pattern = F.concat(F.lit("(?s)(?:<p>|"), mark, F.lit("P>)(.*?)(?:</p>|"), mark, F.lit("/P>)"))
        both = _let(_mark_after(text, "<p>", "<P>", mark), lambda opened: _mark_after(opened, "</p>", "</P>", mark))
        found = _let(both, lambda t: search(_closed_part(t, "</p>", F.concat(mark, F.lit("/P>"))), pattern))
        return F.when(mark.isNull(), search(text, F.lit(LITERAL_PARAGRAPH))).otherwise(finish(found, mark))

    others = F.get(F.filter(F.array(*map(F.lit, MARKS[1:])), lambda mark: F.position(mark, text) == 0), F.lit(0))
    free = F.when(~F.contains(text, F.lit(MARKS[0])), F.lit(MARKS[0])).otherwise(others)
    return F.when(_has_upper_tag(text), _let(free, marked)).otherwise(lower)


def literal_bodies(text: Column) -> Column:
    """Array of paragraph bodies found by the literal tag search."""
    return _literal_search(text, lambda t, pattern: F.regexp_extract_all(t, pattern, F.lit(1)),
                           lambda bodies, mark: F.transform(bodies, lambda body: F.replace(body, mark, F.lit("<"))))


def literal_count(text: Column) -> Column:
    """Number of paragraphs the literal tag search finds."""
    return _literal_search(text, F.regexp_count, lambda n, _: n)


def regex_bodies(text: Column) -> Column:
    """Array of paragraph bodies found by the case-insensitive line-bound match."""
    return F.regexp_extract_all(text, F.lit(REGEX_PARAGRAPH), 1)


def regex_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(REGEX_PARAGRAPH))


def utf8_prefix(text: Column, max_bytes: int) -> Column:
    """Longest prefix of ``text`` within ``max_bytes`` UTF-8 bytes.

    The byte cut backs off up to three bytes so it never splits a character.
    """
    raw = F.encode(text, "UTF-8")
    candidates = [
        F.try_validate_utf8(F.substring(raw, 1, max_bytes - back).cast("string"))
        for back in range(0, 4)
        if max_bytes - back >= 0
    ]
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(*candidates))


def utf8_bytes(text: Column) -> Column:
    return F.octet_length(text)


# Tokens of a statement: comments, text in single and in double quotes (all may run
# to the end), numbers, words and names, any other character.
STATEMENT_TOKEN = (r"""(?s)/\*.*?(?:\*/|\z)|--[^\n]*+|'[^']*+(?:''[^']*+)*+(?:'|\z)|"[^"]*+(?:"|\z)"""
                   r"""|\p{Nd}[\p{L}\p{Nd}_$#.]*+|[\p{L}\p{Nd}_$#]++|.""")


def statement_tokens(text: Column) -> Column:
    """Tokens of a statement without comments and white space; literals are
    ``?`` and unquoted words are lower-cased."""
    tokens = F.filter(F.regexp_extract_all(text, F.lit(STATEMENT_TOKEN), 0),
                      lambda x: ~x.rlike(r"^(?:/\*|--|[\s\p{Z}\p{Cc}])"))
    return F.transform(tokens, lambda x: F.when(x.rlike(r"^['\p{Nd}]"), F.lit("?"))
                       .when(x.rlike(r"^[\p{L}_$#]"), F.lower(x)).otherwise(x))


def without_repeated_literals(tokens: Column) -> Column:
    """A list ``? , ? , ?`` becomes one ``?``."""
    def repeated(x: Column, i: Column) -> Column:
        def at(k: int, token: str) -> Column:
            return F.get(tokens, i + k).eqNullSafe(F.lit(token))
        return ((x == ",") & at(-1, "?") & at(1, "?")) | ((x == "?") & at(-1, ",") & at(-2, "?"))

    return F.filter(tokens, lambda x, i: ~repeated(x, i))


# Statement text clean-up: control characters (Unicode category Cc) and
# double quotes are deleted after trimming spaces.
CONTROL_AND_QUOTES = r'[\p{Cc}"]'
# Default rewrite: sequence start values become 1.
START_WITH_REWRITE = (r"START WITH [0-9]+", "START WITH 1")


def clean_text(text: Column, rewrites: list[tuple[str, str]] | None = None) -> Column:
    """Trim U+0020 at both ends, then delete control characters and double
    quotes, then apply each (pattern, replacement) rewrite in order."""
    out = F.btrim(text, F.lit(" "))
    out = F.regexp_replace(out, CONTROL_AND_QUOTES, "")
    for pattern, replacement in (rewrites if rewrites is not None else [START_WITH_REWRITE]):
        out = F.regexp_replace(out, pattern, replacement)
    return out
