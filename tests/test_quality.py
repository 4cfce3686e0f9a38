from pyspark.sql.functions import lit

from tests.support import assert_matches_sql, make_df, collect_sorted_rows
from tripstar.plans import quality
from tripstar.plans.quality import resends
from tripstar.schema import FACTS


def test_duplicate_upload_detection_is_exact_when_all_hashes_collide(
    spark, folders, monkeypatch
):
    monkeypatch.setattr(resends, "_row_hash", lambda: lit(1))
    duplicates_df = quality.resent_uploads(spark, folders["odd"])
    assert collect_sorted_rows(duplicates_df) == [(8, 6, 4)]
    assert_matches_sql(duplicates_df, "resent_uploads", folders["odd"])


def test_quality_checks_detect_violations_in_stored_warehouse(spark, stocked):
    def run_check(check):
        return collect_sorted_rows(check(spark, stocked.root, imported=False))

    assert (
        run_check(quality.check_primary_keys)
        == run_check(quality.check_foreign_keys)
        == []
    )
    stocked.commit(append={FACTS: make_df(spark, FACTS, [(8, None, 70, 1, None)])})
    assert run_check(quality.check_primary_keys) == [
        ("fact_trips", 8, "duplicate_key", 2, 2)
    ]
    assert run_check(quality.check_foreign_keys) == [("location_dest_id", 70, 1, 8)]
    violations = [row for row in run_check(quality.check_columns) if row[-1]]
    assert violations == [("fact_trips", "location_orig_id", "not_null", 9, 1)]
