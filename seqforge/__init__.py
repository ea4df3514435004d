"""seqforge: load, ingest and query protein sequence collections with Spark.

The package turns FASTA files and JSON protein messages into one keyed,
partitioned protein table and answers questions about it, using only the
DataFrame, SQL and Structured Streaming APIs.

Layout:

* ``sources``   - readers for FASTA line tables, raw FASTA text, message topics
                  and the stored tables.
* ``functions`` - column expressions for the per-record rules (header parsing,
                  sequence prefix, time-based ids, buckets, text cleanup).
* ``operators`` - DataFrame-to-DataFrame steps (FASTA assembly, message
                  decoding, enrichment, versioned upserts, lookups, profiles).
* ``sinks``     - the keyed protein table and the wide-column export.
* ``streaming`` - micro-batch ingest of message and FASTA streams.
* ``plans``     - end-to-end jobs and reports that read the input tables.
"""

__version__ = "0.1.0"
