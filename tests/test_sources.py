"""Reading the activity dimension from CSV: ids cast strictly."""

from __future__ import annotations

import os
import tempfile

import pytest

from wearframe.sources import tables


def _csv(text: str) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "labels.csv")
    with open(path, "w") as f:
        f.write(text)
    return path


def test_label_csv_reads_ids_and_names(spark):
    df = tables.label_table_csv(spark, _csv("activity_id,activity_label\n1, lying\n 24,rope jumping\n0,transient\n"))
    assert sorted(tuple(r) for r in df.collect()) == [(0, "transient"), (1, "lying"), (24, "rope jumping")]
    assert dict(df.dtypes) == {"activity_id": "bigint", "activity_label": "string"}


@pytest.mark.parametrize("bad", ["x1", "", "1.5"])
def test_label_csv_rejects_non_numeric_ids(spark, bad):
    with pytest.raises(ValueError):
        tables.label_table_csv(spark, _csv(f"activity_id,activity_label\n1,lying\n{bad},odd\n"))
