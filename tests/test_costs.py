"""Test that large loads keep shuffle volume and task counts low while producing exact results."""

from unittest.mock import patch

import pyarrow.parquet as pq
from tests.support import get_physical_plan, collect_sorted_rows, settings
from tripstar.id_sets import IdBitmap
from tripstar.operators import numbering
from tripstar.schema import FACTS
from tripstar.sources.warehouse import Warehouse


def capture_sorted_columns(job, *args):
    """Run a job and return its result and the names of all columns passed to `sort_in_ranges`."""
    with patch.object(
        numbering, "sort_in_ranges", wraps=numbering.sort_in_ranges
    ) as sort_spy:
        result = job(*args)
    return result, {
        name for call in sort_spy.call_args_list for name in call.args[0].columns
    }


def test_id_bitmap_membership_is_exact(spark):
    ids = [(id_,) for id_ in (-(2**63), *range(-130, 130), 2**63 - 2, 2**63 - 1)]
    df = spark.createDataFrame([(None,), *ids], "id bigint")
    bitmap = IdBitmap(spark.createDataFrame([(None,), *ids[::3] * 2], "id bigint"))
    assert collect_sorted_rows(bitmap.inside(df)) == ids[::3]
    assert collect_sorted_rows(bitmap.outside(df)) == [
        (None,),
        *sorted(ids[1::3] + ids[2::3]),
    ]


def test_deleting_large_id_range_does_not_shuffle_remaining_facts(spark, root):
    warehouse = Warehouse(spark, root)
    warehouse.commit(append={FACTS: spark.range(60_000)})
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        with patch.object(warehouse, "_write", wraps=warehouse._write) as write_spy:
            warehouse.commit(remove={FACTS: spark.range(2, 59_999)})
    assert collect_sorted_rows(warehouse.read(FACTS), "id") == [(0,), (1,), (59_999,)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        assert "hashpartitioning" not in get_physical_plan(write_spy.call_args.args[1])
