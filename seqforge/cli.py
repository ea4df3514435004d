"""Command line for the jobs and reports (works under ``spark-submit``).

    python -m seqforge report proteins_per_db --tables /data/tables
    python -m seqforge load --tables /data/tables --workspace /shared/load
    python -m seqforge ingest --workspace /shared/ingest --kafka b1:9092,b2:9092 \\
        --topics protein-records,protein-records-retry
    python -m seqforge compact --source /shared/ingest/proteins --target /shared/compacted
    python -m seqforge lookup --table /shared/compacted --sequence MKTAYIAK
"""

from __future__ import annotations

import argparse
import sys

from seqforge.plans import fasta_reports, message_reports, store_reports

REPORTS = {
    "fasta_scan": fasta_reports.fasta_scan,
    "fasta_scan_rejects": fasta_reports.fasta_scan_rejects,
    "header_annotation": fasta_reports.header_annotation,
    "header_rejects": fasta_reports.header_rejects,
    "sequence_prefix": fasta_reports.sequence_prefix_report,
    "record_count": fasta_reports.record_count,
    "proteins_per_db": fasta_reports.proteins_per_db,
    "file_record_counts": fasta_reports.file_record_counts,
    "manifest_check": fasta_reports.manifest_check,
    "load_record_counts": fasta_reports.load_record_counts,
    "repeated_records": fasta_reports.repeated_records,
    "message_key_values": message_reports.message_key_values,
    "json_decoding": message_reports.json_decoding,
    "message_rejects": message_reports.message_rejects,
    "offset_ranges": message_reports.offset_ranges,
    "stream_reject_summary": message_reports.stream_reject_summary,
    "duplicate_payloads": message_reports.duplicate_payloads,
    "late_messages": message_reports.late_messages,
    "record_id": message_reports.record_id,
    "keyed_upsert": message_reports.keyed_upsert,
    "top_rewritten_keys": message_reports.top_rewritten_keys,
    "overwritten_versions": message_reports.overwritten_versions,
    "accession_sequence_changes": message_reports.accession_sequence_changes,
    "batch_sequence_lookup": store_reports.batch_sequence_lookup,
    "bucket_distribution": store_reports.bucket_distribution,
    "store_validation": store_reports.store_validation,
    "legacy_duplicate_records": store_reports.legacy_duplicate_records,
    "sequence_length_stats": store_reports.sequence_length_stats,
    "shared_sequences": store_reports.shared_sequences,
    "approx_distinct_sequences": store_reports.approx_distinct_sequences,
    "approx_length_quantiles": store_reports.approx_length_quantiles,
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="seqforge", description=__doc__.split("\n\n")[0])
    p.add_argument("--master", help="Spark master (default: from spark-submit)")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("report", help="run a report over the input tables")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    r.add_argument("--out", help="write the result as Parquet here instead of showing it")
    r.add_argument("--show", type=int, default=50)

    ld = sub.add_parser("load", help="bulk-load the manifest's FASTA files")
    ld.add_argument("--tables", required=True)
    ld.add_argument("--workspace", required=True, help="folder of the table, rejects and reports")
    ld.add_argument("--landing", help="load raw FASTA files under this folder instead of the line table")
    ld.add_argument("--buckets", type=int, default=16)

    ing = sub.add_parser("ingest", help="ingest protein messages into the table")
    ing.add_argument("--workspace", required=True)
    src = ing.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka", help="bootstrap servers")
    src.add_argument("--envelopes", help="folder of message envelope Parquet files")
    ing.add_argument("--topics", default="protein-records,protein-records-retry")
    ing.add_argument("--starting", default="latest", help="latest, earliest or a JSON offset map")
    ing.add_argument("--once", action="store_true", help="process what is available, then stop")
    ing.add_argument("--buckets", type=int, default=16)

    cp = sub.add_parser("compact", help="rewrite a versioned table as one row per key")
    cp.add_argument("--source", required=True)
    cp.add_argument("--target", required=True)
    cp.add_argument("--buckets", type=int, default=16)

    lk = sub.add_parser("lookup", help="find a sequence in a protein table")
    lk.add_argument("--table", required=True)
    lk.add_argument("--sequence", required=True)
    lk.add_argument("--db")
    lk.add_argument("--buckets", type=int, default=16)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from seqforge.session import build_session

    spark = build_session(args.master)
    if args.command == "report":
        df = REPORTS[args.name](spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=80)
    elif args.command == "load":
        from seqforge.plans.bulk_load import LoadTables, bulk_load
        from seqforge.sources import tables

        load_tables = LoadTables.at(spark, args.workspace, args.buckets)
        lines = None if args.landing else tables.fasta_lines(spark, args.tables)
        done = bulk_load(spark, lines, tables.fasta_files(spark, args.tables), load_tables,
                         landing=args.landing)
        print(f"loads completed: {done}")
        load_tables.reports.read().orderBy("load_id").show(100, truncate=False)
    elif args.command == "ingest":
        from seqforge.sources.topic import read_envelope_files, read_kafka
        from seqforge.streaming.ingest import IngestTables

        ingest_tables = IngestTables(spark, args.workspace, buckets=args.buckets)
        if args.kafka:
            stream = read_kafka(spark, args.kafka, args.topics.split(","), args.starting)
        else:
            stream = read_envelope_files(spark, args.envelopes)
        query = ingest_tables.ingest().start(stream, ingest_tables.checkpoint, available_now=args.once)
        query.awaitTermination()
    elif args.command == "compact":
        from seqforge.sinks.table import ProteinTable

        source = ProteinTable(spark, args.source, args.buckets)
        source.compact_to(ProteinTable(spark, args.target, args.buckets))
    elif args.command == "lookup":
        from seqforge.sinks.table import ProteinTable

        ProteinTable(spark, args.table, args.buckets).lookup(args.sequence, args.db).show(truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
