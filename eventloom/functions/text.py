"""Whitespace tokenizer and word flattening.

Lines are split at every single separator character -- space, tab, LF, CR,
vertical tab (U+000B) and form feed (U+000C), the JVM's ``\\s`` class.  Leading
and inner empty tokens are kept and trailing empty tokens are dropped, as the
JVM's ``String.split`` does; an empty line yields one empty token, a line made
only of separators yields none and a null line yields none.  No trimming, case
folding or Unicode normalisation is applied, so no-break and other Unicode
spaces stay inside tokens.

Everything here is a built-in column expression, so it runs inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The separator characters: space, tab, LF, CR, vertical tab, form feed.
SEPARATORS = " \t\n\r\u000b\u000c"
SEPARATOR_CLASS = "[ \\t\\n\\r\\x0B\\f]"


def _strip_trailing(line: Column) -> Column:
    return F.rtrim(line, F.lit(SEPARATORS))


def split_tokens(line: Column) -> Column:
    """Array of tokens of ``line`` (null for a null line)."""
    stripped = _strip_trailing(line)
    return (
        F.when(line.isNull(), F.lit(None).cast("array<string>"))
        .when((line != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, SEPARATOR_CLASS, -1))
    )


def explode_tokens(
    df: DataFrame, text_col: str, keep: list[str], pos: str = "pos", token: str = "token"
) -> DataFrame:
    """One row per token: the ``keep`` columns, 0-based ``pos`` and ``token``.

    A narrow, shuffle-free flatten (``posexplode``); null and separator-only
    texts produce no rows.
    """
    return df.select(
        *keep, F.posexplode(split_tokens(F.col(text_col))).alias(pos, token)
    )


def word_counts(tokens: DataFrame, token: str = "token", word: str = "word", count: str = "count") -> DataFrame:
    """Number of occurrences per distinct token.

    A hash aggregate with map-side partial counts, so a very common word costs
    one partial row per input partition before the shuffle.
    """
    return tokens.groupBy(F.col(token).alias(word)).agg(F.count(F.lit(1)).alias(count))
