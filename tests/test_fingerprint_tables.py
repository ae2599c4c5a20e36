"""Content fingerprints of every ingested record equal a plain-Python hash."""

from civitas.plans import ingest
from tests.conftest import data_root
from tests.test_jobs import _py_fingerprint


def test_fingerprints_of_all_records(spark):
    root = data_root("sf0.1")
    rows, _ = ingest.ingest_pages(ingest.pages(spark, root))
    got = ingest.fingerprint(rows).collect()
    assert got
    for r in got:
        assert (r["checksum"], r["version"]) == _py_fingerprint(r, ingest.params.DATA_GOV_BASE_URL)
