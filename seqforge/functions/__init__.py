"""Column expressions for the per-record rules."""

from seqforge.functions.derived import (
    DEFAULT_BUCKETS,
    hash_bucket,
    random_bucket,
    sequence_prefix,
    time_uuid,
)
from seqforge.functions.header import (
    UNKNOWN,
    header_accession,
    header_db,
    is_malformed_header,
)
from seqforge.functions.text import is_blank, strip_pad, utf8_length, utf8_text

__all__ = [
    "DEFAULT_BUCKETS", "UNKNOWN", "hash_bucket", "header_accession", "header_db",
    "is_blank", "is_malformed_header", "random_bucket", "sequence_prefix",
    "strip_pad", "time_uuid", "utf8_length", "utf8_text",
]
