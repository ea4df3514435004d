"""FASTA header rules: source database and accession from the header line.

The rule counts ``|`` in the whole header, free text included.  ``head`` is the
text before the first ``|``; its *tag* is the text after head's first ``>`` up
to the next ``>`` (or head's end).

* two or more pipes: ``db`` is the tag, ``accession`` the second
  ``|``-separated field (possibly empty);
* one pipe: ``db`` is ``UNKNOWN`` and ``accession`` the tag;
* no pipe: both are ``UNKNOWN``.

Nothing is trimmed.  Two header shapes cannot be split and are *malformed*:
pipes only at the very end after the first one (``^[^|]*[|]{2,}$``), or a pipe
with no ``>`` followed by a non-``>`` character in ``head``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"
MALFORMED_HEADER = "malformed_header"


def pipe_count(description: Column) -> Column:
    return F.length(description) - F.length(F.replace(description, F.lit("|"), F.lit("")))


def header_head(description: Column) -> Column:
    """Text before the first pipe (the whole header when it has none)."""
    return F.substring_index(description, "|", 1)


def header_tag(description: Column) -> Column:
    """Text after the first '>' of the head, up to the next '>'."""
    head = header_head(description)
    after_marker = F.substring(head, F.instr(head, ">") + 1, F.lit(2147483647))
    return F.substring_index(after_marker, ">", 1)


def is_malformed_header(description: Column) -> Column:
    pipes = pipe_count(description)
    # Pipes only, from the first pipe to the end, and at least two of them.
    only_trailing_pipes = (pipes >= 2) & (pipes == F.length(description) - F.instr(description, "|") + 1)
    no_tag = (pipes >= 1) & ~header_head(description).rlike(">[^>]")
    return only_trailing_pipes | no_tag


def header_db(description: Column) -> Column:
    pipes = pipe_count(description)
    return F.when(pipes >= 2, header_tag(description)).otherwise(F.lit(UNKNOWN))


def header_accession(description: Column) -> Column:
    pipes = pipe_count(description)
    return (F.when(pipes >= 2, F.split_part(description, F.lit("|"), F.lit(2)))
            .when(pipes == 1, header_tag(description))
            .otherwise(F.lit(UNKNOWN)))
