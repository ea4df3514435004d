"""Fixed schemas of the protein data model.

One protein row has seven columns.  The table key is
``(db, randompartition, amino, accession)``: ``(db, randompartition)`` is the
partition key and rows cluster by ``amino`` then ``accession``.
"""

from pyspark.sql import types as T

# Columns of a stored protein row, in table order.
PROTEIN_COLUMNS = ["uuid", "db", "accession", "description", "amino", "firstaminos", "randompartition"]

# The row key; all four columns together identify a row.
KEY_COLUMNS = ["db", "randompartition", "amino", "accession"]

PROTEIN_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("db", T.StringType()),
    T.StructField("accession", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("amino", T.StringType()),
    T.StructField("firstaminos", T.StringType()),
    T.StructField("randompartition", T.IntegerType()),
])

# Version of a write.  Rows of one key compare by this struct, field by field:
# files use (submitted_at, path, 0, record_no), messages use
# (timestamp, topic, partition, offset).
VERSION_TYPE = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("block", T.LongType()),
    T.StructField("pos", T.LongType()),
])

# The payload fields read from a JSON protein message.  The derived fields a
# producer may also send (uuid, firstaminos, randompartition) are recomputed,
# so they are not part of the decoding schema.
MESSAGE_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("db", T.StringType()),
    T.StructField("accession", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("amino", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])

# Envelope of a message as a topic source delivers it.
MESSAGE_ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One physical line of a FASTA file.
FASTA_LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("eol", T.StringType()),
])

# Load manifest: one row per listing of a file.
FASTA_MANIFEST_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("compression", T.StringType()),
])

# Largest key value the wide-column store accepts, in bytes.
MAX_KEY_BYTES = 65535
