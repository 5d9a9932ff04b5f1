"""A consistent library breaks no rule, and each refused row would."""

import pytest

from conftest import data_dir
from lendwise import schema
from lendwise.operators.integrity import audit_library_integrity
from lendwise.sources.loader import load_consistent_library, load_table
from lendwise.sources.tables import load_library


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_rule_holds_and_every_refusal_is_needed(spark, scratch_dir, scale):
    folder = data_dir(scale)
    reasons = load_consistent_library(spark, folder, f"{scratch_dir}/run").collect()
    db = load_library(spark, f"{scratch_dir}/run/tables")
    assert audit_library_integrity(db).collect() == []
    admitted = {t: [row.asDict() for row in db[t].collect()] for t in schema.TABLE_ORDER}
    listed = 0
    for table in schema.TABLE_ORDER:
        key = schema.PRIMARY_KEYS[table]
        refused = [row.asDict() for row in spark.read.parquet(f"{scratch_dir}/run/refused/{table}").collect()]
        listed += len(refused)
        _, loaded, quarantined = load_table(spark, folder, table, f"{scratch_dir}/again")
        assert len([row for row in refused if row["refusal"] == "own_rule"]) == quarantined.count()
        assert len(admitted[table]) + len(refused) == loaded.count() + quarantined.count()
        references = [(c, {row[k] for row in admitted[p]}) for t, c, p, k, _ in schema.REFERENCES if t == table]
        unique = [key, *[columns for t, columns in schema.UNIQUE_KEYS if t == table]]
        holders = [{tuple(row[c] for c in columns): tuple(row[c] for c in key) for row in admitted[table]} for columns in unique]
        for row in refused:
            orphan = any(row[column] is not None and row[column] not in parents for column, parents in references)
            if row["refusal"] == "missing_parent":
                assert orphan
            if row["refusal"] == "not_unique":
                own = tuple(row[c] for c in key)
                held = [holder.get(tuple(row[c] for c in columns)) for columns, holder in zip(unique, holders)]
                assert not orphan and any(other is not None and other <= own for other in held)
    assert len(reasons) == listed
