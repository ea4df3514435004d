"""The command line runs a report and a load end to end."""

import os

from seqforge import cli
from tests.conftest import sf_dir


def test_report_and_load(spark, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "per_db")
    assert cli.main(["report", "proteins_per_db", "--tables", sf_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    ws = os.path.join(scratch_dir, "load")
    assert cli.main(["load", "--tables", sf_dir("sf0.001"), "--workspace", ws]) == 0
    assert "loads completed" in capsys.readouterr().out
    assert cli.main(["compact", "--source", os.path.join(ws, "proteins"), "--target", os.path.join(ws, "c")]) == 0
    assert cli.main(["lookup", "--table", os.path.join(ws, "c"), "--sequence", "MK"]) == 0


def test_ingest_once_from_envelope_files(spark, scratch_dir):
    import shutil

    from seqforge.sinks.table import ProteinTable

    folder = os.path.join(scratch_dir, "topic")
    os.makedirs(folder)
    shutil.copy(os.path.join(sf_dir("sf0.001"), "messages.parquet"), os.path.join(folder, "part-0.parquet"))
    ws = os.path.join(scratch_dir, "ingest")
    assert cli.main(["ingest", "--workspace", ws, "--envelopes", folder, "--once"]) == 0
    assert ProteinTable(spark, os.path.join(ws, "proteins")).read().count() > 0
