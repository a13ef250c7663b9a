"""Normalisation of free-text keys in the feed: service names and client ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space: spaces, tabs, line breaks, vertical tab and form feed.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space (not only blanks, as Spark's trim does)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_SPACE, "")


# Any character outside ASCII; pure ASCII text is already in NFC form.
_NON_ASCII = r"[^\x00-\x7F]"


def nfc(c: Column) -> Column:
    """Unicode NFC form, computed in the JVM by ICU (bundled with Spark).

    The ICU call runs only for text with non-ASCII characters (ASCII text is
    already NFC), which also keeps null input away from it.
    """
    composed = F.call_function("java_method", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c,
                               F.lit(False))
    return F.when(c.rlike(_NON_ASCII), composed).otherwise(c)


def service_key(c: Column | str) -> Column:
    """Normalised service name: stripped, NFC, lower-cased; empty becomes null.

    ' Roaming', 'ROAMING' and 'roaming' share one key, and so do composed and
    decomposed spellings of an accented name.
    """
    return F.nullif(F.lower(nfc(strip_space(c))), F.lit(""))


def client_key(c: Column | str) -> Column:
    """Client id with surrounding white space removed; empty becomes null."""
    return F.nullif(strip_space(c), F.lit(""))
