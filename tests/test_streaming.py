"""The streams give the batch results however the input is cut, across a restart."""

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from lendwise import schema
from lendwise.operators import access
from lendwise.sources.tables import read_table
from lendwise.streaming.access import start_access_stream


def _split(table_path, out_dir, parts, order_by=None):
    """Copy a table into ``parts`` files, plus repeated rows at the end."""
    t = pq.read_table(table_path)
    if order_by is not None:
        t = t.sort_by(order_by)
    n = t.num_rows
    step = -(-n // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{out_dir}/part-{i:03d}.parquet")
    # The first rows delivered again at the end.
    pq.write_table(t.slice(0, 50), f"{out_dir}/part-{parts:03d}.parquet")


def test_access_stream_outputs_each_request_once(spark, scratch_dir, tmp_path):
    folder = data_dir("sf0.001")
    src = tmp_path / "access"
    src.mkdir()
    _split(f"{folder}/access_log.parquet", src, 3)
    root = f"{scratch_dir}/access"
    q = start_access_stream(spark, folder, root, source=str(src), max_files_per_trigger=1)
    q.awaitTermination()
    q = start_access_stream(spark, folder, root, source=str(src))
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/labelled").collect())
    want = sorted(tuple(r) for r in access.authorize_requests(read_table(spark, folder, "access_log")).collect())
    assert got == want
