"""Text helpers shared by the FASTA and message paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters stripped from both ends of a sequence line: U+0000 to U+0020,
# the control characters and the space.
LINE_PAD_CHARS = "".join(chr(code) for code in range(0x00, 0x21))

# The byte-order mark that may open a file's first line.
BYTE_ORDER_MARK = "\ufeff"


def strip_pad(col: Column) -> Column:
    """Remove U+0000..U+0020 from both ends (tabs and controls included)."""
    return F.btrim(col, F.lit(LINE_PAD_CHARS))


def is_blank(col: Column) -> Column:
    """True when nothing remains after stripping U+0000..U+0020."""
    return strip_pad(col) == F.lit("")


def utf8_text(col: Column) -> Column:
    """Decode UTF-8 bytes to a string; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def utf8_length(col: Column) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(col).cast("long")
