"""Message envelopes: text projection, JSON decoding, rejects, offsets.

A message has Spark's topic-source envelope (key, value, topic, partition,
offset, timestamp, timestampType).  Decoding works the same on a batch frame
and on a streaming frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqforge.functions.text import utf8_text

# Reasons a message cannot become a record, in the order they are checked.
EMPTY_MESSAGE = "empty_message"
MALFORMED_JSON = "malformed_json"
MISSING_KEY = "missing_key"
MISSING_SEQUENCE = "missing_sequence"

# The field of an object placed after each payload: where it is found second of
# two, the text before it is exactly one JSON value.  No payload has such a field.
_END = "__end_of_payload"

_PAYLOAD = T.StructType([
    T.StructField("db", T.StringType()),
    T.StructField("accession", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("amino", T.StringType()),
    T.StructField(_END, T.StringType()),
])

# Reader options: single-quoted strings and unquoted field names are accepted,
# field names match case-sensitively, unknown fields are ignored.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
    "allowNonNumericNumbers": "false",
}


# Spark writes numbers with a fraction or an exponent anew when a field takes them
# as text (1.50 becomes 1.5).  So they are put in quotes first, between two marks
# that no text holds.  What may precede one: strings, names, whole numbers, other characters.
_MARK = "\ufdd0"
_PRECEDING = r"""\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+'|[A-Za-z_$][\w$]*+|-?\d++(?![.eE])|[^"'\w$-])*+)"""
_DECIMAL = r"(-?\d++(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++))"
_MAY_HOLD_DECIMAL = r"[:,\[]\s*-?\d+[.eE]"


def _decimals_quoted(text: Column) -> Column:
    quoted = F.regexp_replace(text, _PRECEDING + _DECIMAL, f'$1"{_MARK}$2{_MARK}"')
    return F.when(text.rlike(_MAY_HOLD_DECIMAL), quoted).otherwise(text)


def _as_sent(field: Column) -> Column:
    """A decoded field with its numbers as the message wrote them."""
    return F.when(field.contains(_MARK), F.regexp_replace(field, f'"?{_MARK}([^{_MARK}]*){_MARK}"?', "$1")).otherwise(field)


def key_values(messages: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (invalid sequences become U+FFFD)."""
    return messages.select("topic", "partition", "offset",
                           utf8_text(F.col("key")).alias("key"),
                           utf8_text(F.col("value")).alias("value"))


def decode(messages: DataFrame) -> DataFrame:
    """Parse every message; add ``payload`` fields and ``reason`` (null when valid).

    Output columns: the envelope's topic, partition, offset, timestamp, the
    value as text, db, accession, description, amino and reason.
    """
    text = utf8_text(F.col("value"))

    def with_payload(text: Column) -> Column:
        closed = F.concat(F.lit("["), _decimals_quoted(text), F.lit(f',{{"{_END}":"1"}}]'))
        return F.struct(text.alias("value_text"), F.from_json(closed, T.ArrayType(_PAYLOAD), JSON_OPTIONS).alias("_all"))

    # Spark copies a projected expression into the filters above it, but not what
    # a generator returns; so each message is parsed once.
    staged = messages.select("topic", "partition", "offset", "timestamp",
                             (F.col("value").isNull() | (F.octet_length("value") == 0)).alias("_empty"),
                             F.inline_outer(F.transform(F.array(text), with_payload))
                             ).withColumn("p", F.get("_all", F.lit(0)))
    whole = (F.size("_all") == 2) & (F.get("_all", F.lit(1))[_END] == "1")
    reason = (F.when(F.col("_empty"), F.lit(EMPTY_MESSAGE))
              .when(F.col("p").isNull() | ~F.coalesce(whole, F.lit(False)), F.lit(MALFORMED_JSON))
              .when(F.col("p.db").isNull() | F.col("p.accession").isNull(), F.lit(MISSING_KEY))
              .when(F.col("p.amino").isNull(), F.lit(MISSING_SEQUENCE)))
    return staged.select("topic", "partition", "offset", "timestamp", "value_text",
                         *[_as_sent(F.col(f"p.{name}")).alias(name) for name in ("db", "accession", "description", "amino")],
                         reason.alias("reason"))


def decoded_records(decoded: DataFrame) -> DataFrame:
    """Valid records of a decoded frame."""
    return (decoded.where(F.col("reason").isNull())
            .select("topic", "partition", "offset", "timestamp", "db", "accession", "description", "amino"))


def decode_rejects(decoded: DataFrame) -> DataFrame:
    """Rejected messages of a decoded frame, with their first failing reason."""
    return (decoded.where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "timestamp", "reason", F.col("value_text").alias("value")))


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Half-open offset range and message count per topic partition."""
    return (messages.groupBy("topic", "partition")
            .agg(F.min("offset").alias("from_offset"),
                 (F.max("offset") + 1).alias("until_offset"),
                 F.count(F.lit(1)).alias("messages")))
