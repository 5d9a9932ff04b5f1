"""What jobs write: loaded tables with their quarantine, and runs that later work starts from."""

import glob

import pytest
from conftest import data_dir
from lendwise import schema
from lendwise.operators import lifecycle
from lendwise.plans import jobs, requests
from lendwise.sources.exports import write_clustered
from lendwise.sources.loader import load_library_tables
from lendwise.sources.storage import open_run, read_changes
from lendwise.sources.tables import load_library, read_table


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("job, operator", [
    (jobs.process_returns_job, lambda db, log: lifecycle.process_returns(db, requests.snapshot_return_requests(log))),
    (jobs.process_checkouts_job, lambda db, log: lifecycle.process_checkouts(db, requests.checkout_requests(log))),
    (jobs.update_loans_job, lambda db, log: lifecycle.update_loans(db, requests.first_return_dates(log))),
])
def test_written_changes_give_the_whole_tables(spark, scratch_dir, job, operator):
    folder = data_dir("odd")
    job(spark, folder, out_dir=scratch_dir)
    (run,) = glob.glob(f"{scratch_dir}/**/run-*", recursive=True)
    got, want = open_run(spark, run, folder), operator(load_library(spark, folder), read_table(spark, folder, "circulation_log"))[0]
    for table in ("loans", "books", "penalties"):
        assert sorted({*rows(got[table])}) == sorted({*rows(want[table])}), table
