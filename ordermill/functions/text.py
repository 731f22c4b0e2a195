"""Text normalisation and hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; a plain ``trim`` removes spaces only."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def title_case(text: Column | str) -> Column:
    """Title-case every sequence of letters: ``o'neil MARY-jane`` becomes ``O'Neil Mary-Jane``.

    ``initcap`` alone treats only spaces as word boundaries.
    """
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")


def normalise_email(email: Column | str) -> Column:
    """Strip and lowercase an email address for storage and comparison."""
    return F.lower(strip_text(email))


def row_hash(*columns: str) -> Column:
    """Return a deterministic SHA-256 hash of the given string columns.

    Each value is length-prefixed, so null and the empty string hash differently and column
    boundaries are unambiguous.
    """
    encoded = [
        F.expr(f"coalesce(length(`{name}`) || ':' || `{name}`, '-')")
        for name in columns
    ]
    return F.sha2(F.concat(*encoded), 256)
