"""Scalar column expressions: returns, NaN handling, symbols, instants and words."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A letter or a decimal digit, in any script; whole words and token ends are judged by it.
WORD_CHAR = r"[\p{L}\p{Nd}]"
NON_WORD_CHAR = r"[^\p{L}\p{Nd}]"

# ISO-8601 date and time with an optional fraction and zone; text that does not fit this
# shape is never handed to the timestamp cast, which also accepts words such as 'yesterday'.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are costly to compute, such as parsed JSON, and used several times.

    Spark repeats a plain column's expression in every filter that it moves below it. What a
    generator makes stays where it is, so these are computed once a row.
    """
    made = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline_outer(F.array(made)))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def bar_return(open_: str | Column = "OPEN", close: str | Column = "CLOSE") -> Column:
    """Open-to-close change of one bar, (CLOSE - OPEN) / OPEN.

    NULL when OPEN is 0, NULL or NaN, or CLOSE is NULL or NaN, so the result is never
    infinite or NaN and a missing open never aborts a job.
    """
    o, c = col_(open_), col_(close)
    valid = o.isNotNull() & c.isNotNull() & ~F.isnan(o) & ~F.isnan(c) & (o != 0)
    r = F.when(valid, (c - o) / o)
    return F.when(~F.isnan(r) & (F.abs(r) != F.lit(float("inf"))), r)


def simple_return(open_: str | Column = "OPEN", close: str | Column = "CLOSE") -> Column:
    """CLOSE / OPEN - 1, for clean bars whose prices are positive."""
    return col_(close) / col_(open_) - 1


def trim_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` removes only blanks)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def normalise_symbol(c: str | Column) -> Column:
    """Symbol as the ingest compares it: white space trimmed, upper case."""
    return F.upper(trim_space(c))


def parse_iso_instant(c: str | Column) -> Column:
    """Parse an ISO-8601 instant (no zone means UTC); NULL when empty or invalid.

    A text without a zone gets 'Z', so the session time zone never matters. Impossible dates
    such as 31 February give NULL through ``try_cast``.
    """
    c = col_(c)
    zoned = F.when(c.rlike(r"(Z|[+-]\d{2}(:?\d{2})?)$"), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_INSTANT), zoned.try_cast("timestamp"))


def utc_wall_clock(instant: str | Column) -> Column:
    """An instant as its naive UTC wall-clock time, whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_(instant)),
                          F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def wall_clock(instant: str | Column, zone: str) -> Column:
    """An instant as naive wall-clock time in ``zone``, whatever the session time zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(instant))


def truncate_instant_to_hour(instant: str | Column) -> Column:
    """An instant truncated to the whole UTC hour, as an instant."""
    hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(col_(instant)) / hour) * hour)


def literal_alternation(words: Iterable[str]) -> str:
    """A regex alternation matching each word literally (metacharacters carry no meaning)."""
    quoted = [r"\Q" + w.replace(r"\E", r"\E\\E\Q") + r"\E" for w in words]
    return "(?:" + "|".join(quoted) + ")"


def whole_word_pattern(words: Iterable[str]) -> str:
    """Regex for any of ``words`` bounded by text ends or non-letter, non-digit characters."""
    return rf"(?<!{WORD_CHAR}){literal_alternation(words)}(?!{WORD_CHAR})"


def split_tokens(c: str | Column) -> Column:
    """Split text on white space into its non-empty tokens."""
    return F.filter(F.split(col_(c), r"\s+"), lambda t: t != "")


def strip_token(t: Column) -> Column:
    """Remove non-letter, non-digit characters from both ends, unless nothing would remain."""
    stripped = F.regexp_replace(t, rf"^{NON_WORD_CHAR}+|{NON_WORD_CHAR}+$", "")
    return F.when(stripped == "", t).otherwise(stripped)


def stripped_tokens(c: str | Column) -> Column:
    """The tokens of ``split_tokens``, each as ``strip_token`` leaves it, in one pass over the text:
    from a token's first letter or digit to its last, or a whole token that has none."""
    return F.regexp_extract_all(col_(c), F.lit(rf"{WORD_CHAR}(?:\S*{WORD_CHAR})?|(?<!\S)[^\s\p{{L}}\p{{Nd}}]+(?!\S)"), F.lit(0))


def may_hide_json(body: Column) -> Column:
    """Whether a JSON text may hold a string whose own text is an object. Between a quote and
    a brace (plain or escaped) JSON allows nothing else, so other texts need no closer look."""
    return body.rlike(r'"\s*(\{|\\u007[bB])')


def is_json_string(value: Column) -> Column:
    """Whether a variant holds a JSON string; false for NULL."""
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def content_key(c: str | Column) -> Column:
    """A fixed-width key for a text, used to score each distinct text once."""
    return F.sha2(col_(c), 256)
