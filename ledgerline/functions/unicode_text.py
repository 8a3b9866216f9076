"""Text functions that need the Unicode tables, on Arrow batches of strings."""

from __future__ import annotations

import html
import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Soft hyphen, grapheme joiner, zero-width characters and marks of direction, line and paragraph separators, byte order mark.
_UNSEEN = re.compile("[\u00ad\u034f\u200b-\u200f\u2028\u2029\ufeff]")


def _fold(text: str) -> str:
    if text.isascii():
        return text
    return "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))


@F.pandas_udf(T.StringType())
def fold_accents(texts: pd.Series) -> pd.Series:
    """Letters without their accents, by compatibility decomposition: é is e, ﬁ is fi. Null stays null."""
    return pd.Series([_fold(text) if isinstance(text, str) else None for text in texts], dtype=object)


@F.pandas_udf(T.StringType())
def plain_text(texts: pd.Series) -> pd.Series:
    """Readable text of a mail field: character references decoded once, unseen characters removed, white space made single blanks.

    Null becomes an empty text.
    """
    return texts.fillna("").map(lambda text: " ".join(_UNSEEN.sub("", html.unescape(text)).split()))
