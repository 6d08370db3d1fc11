"""Text helpers: white-space trimming and CSV field splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field with the comma before it: a double-quoted field (quotes
# doubled inside) with whatever follows its closing quote, or an unquoted run
# up to the next comma.  The possessive quantifiers never go back, so a field
# of any length is read in a loop, not by recursion.  The line is
# read with a comma put in front, so every match consumes a comma and none
# is empty (an empty match would make the regex engine skip a character).
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def csv_fields(line: Column) -> Column:
    """Split one CSV line into its fields, honouring double-quote quoting.

    Quoted fields lose their surrounding quotes and a doubled quote becomes
    one quote, so '"12,345"' is the single field '12,345'.  A field with text
    after its closing quote keeps both, so that it fails later checks.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
