"""Text keys and the vendor-name cleaner, as built-in column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, where the value is computed once a row, however often `use` reads it.

    It also keeps many text searches out of the code generated for the columns around them, which
    would become too long to be compiled and run slowly.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_to_null(col: Column | str) -> Column:
    """Null for null or empty text, the text otherwise."""
    c = _c(col)
    return F.when(c != "", c)


def is_blank(col: Column | str) -> Column:
    """True for null or empty text."""
    return F.coalesce(_c(col), F.lit("")) == ""


def norm_key(col: Column | str) -> Column:
    """Lower-case text with every character outside a-z0-9 removed; null reads as empty."""
    return F.regexp_replace(F.lower(F.coalesce(_c(col), F.lit(""))), r"[^a-z0-9]+", "")


def mask4(col: Column | str) -> Column:
    """Last four digits of a card or account mask; null reads as empty."""
    digits = F.regexp_replace(F.coalesce(_c(col), F.lit("")), r"[^0-9]+", "")
    return F.substring(digits, -4, 4)


def account_match_name(col: Column | str) -> Column:
    """Account name as used to line up the two exports: outer spaces trimmed, upper case."""
    return F.upper(F.trim(_c(col)))


def sha256_hex(col: Column | str) -> Column:
    """Lower-case hex SHA-256 of text."""
    return F.sha2(_c(col), 256)


def joined_key(*cols: Column) -> Column:
    """Text joined by '|' with nulls read as empty."""
    return F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


# Payment-wallet prefixes stripped from the start of a bank description.
PAYMENT_PREFIXES = r"^(APLPAY|APPLE PAY|GOOGLE PAY|SQ \*|TST\*|PAYPAL \*)\s*"
# A web scheme or 'www.' at the start of a word.
WEB_SCHEME = r"\b(?:HTTPS?://|WWW\.)"
# A .com/.net/.org suffix and any URL path after it.
WEB_SUFFIX = r"\.(?:COM|NET|ORG)(?:/[A-Z0-9./_-]*)?"
# Store numbers and references: two or more digits, optionally after '#' or '*'.
NUMBER_RUN = r"[#*]?[0-9]{2,}"
# Anything that is not a capital letter, a digit or '&'.
NON_NAME_CHARS = r"[^A-Z0-9&]+"


def clean_vendor(col: Column | str) -> Column:
    """Readable vendor name from raw bank description text.

    Upper-case; strip a wallet prefix, web scheme, web suffix with path, number runs and
    punctuation; collapse to single spaces; blank becomes null; then title case by word.
    """
    t = F.upper(_c(col))
    t = F.regexp_replace(t, PAYMENT_PREFIXES, "")
    t = F.regexp_replace(t, WEB_SCHEME, "")
    t = F.regexp_replace(t, WEB_SUFFIX, " ")
    t = F.regexp_replace(t, NUMBER_RUN, " ")
    t = F.regexp_replace(t, NON_NAME_CHARS, " ")
    # nullif computes the replacements once; a condition on the text would hold them twice.
    return F.initcap(F.lower(F.nullif(F.trim(t), F.lit(""))))


def description_text(description: Column | str, full_description: Column | str) -> Column:
    """The text a transaction is judged by: description, else full description, else empty."""
    return F.coalesce(_c(description), _c(full_description), F.lit(""))
