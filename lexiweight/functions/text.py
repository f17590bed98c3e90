"""Column expressions that turn text into tokens and terms.

A token is a maximal run of characters other than the five ASCII separators
space, tab, line feed, carriage return and form feed. Vertical tab, no-break
space and the byte order mark are *not* separators, so they stay inside a
token. A term is the token with every character outside ASCII letters and
digits deleted; case is kept and the result may be the empty string, which is
a term like any other.

Everything here is a JVM-side expression, so it runs inside whole-stage
code generation and never calls into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only characters that separate tokens: space, tab, LF, CR, form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
# Characters a term keeps: ASCII letters and digits; everything else is deleted.
NON_TERM_CHARACTERS = r"[^a-zA-Z0-9]"


def token_array(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order; empty for blank or NULL text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), F.lit(0)),
        F.array().cast("array<string>"),
    )


def term_of(token: Column | str) -> Column:
    """The term a token normalizes to (may be the empty string)."""
    token = F.col(token) if isinstance(token, str) else token
    return F.regexp_replace(token, NON_TERM_CHARACTERS, "")


def term_array(text: Column | str) -> Column:
    """Array of the terms of ``text`` in token order."""
    return F.transform(token_array(text), lambda t: term_of(t))


def query_terms(text: Column | str) -> Column:
    """Distinct non-empty terms of a search text, in first-seen order."""
    terms = term_array(text)
    return F.array_distinct(F.filter(terms, lambda t: t != F.lit("")))
