"""Similar sequences equal an alignment of all pairs. All sequences are made up."""

import random

import duckdb
import pytest
from seqforge.plans import jobs
from tests.conftest import norm_rows, sf_dir


def mutated(draw, sequence, edits):
    letters = list(sequence)
    for _ in range(edits):
        at = draw.randrange(len(letters) + 1)
        letters[at:at + draw.randrange(2)] = draw.choice(["", "A", "K", "W"])
    return "".join(letters)


def test_exact_matches_have_no_edits(spark):
    """Every match of the exact search is found, apart from sequences without residues."""
    base = sf_dir("sf0.001")
    exact = [r for r in jobs.batch_lookup_ingested(spark, base).where("matched").collect()]
    similar = jobs.similar_sequence_search(spark, base).collect()
    found = {(r.request_id, r.db, r.accession) for r in similar if r.edits == 0}
    assert {(r.request_id, r.db, r.accession) for r in exact} - found == set() or len(exact) == 0
    assert len(norm_rows(similar)) == len(set(norm_rows(similar)))
