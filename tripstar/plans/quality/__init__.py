"""Read-only data quality checks: integrity rules, profiling, spelling variants and feed health."""

from tripstar.plans.quality.feeds import arrival_delay_by_source, datasource_silences
from tripstar.plans.quality.integrity import (
    check_columns,
    check_foreign_keys,
    check_primary_keys,
)
from tripstar.plans.quality.profile import profile_raw_columns
from tripstar.plans.quality.reconcile import reconcile_uploads
from tripstar.plans.quality.resends import resent_uploads
from tripstar.plans.quality.variants import (
    coordinate_spelling_variants,
    name_variants,
    region_conflicts,
)

__all__ = [
    "arrival_delay_by_source",
    "check_columns",
    "check_foreign_keys",
    "check_primary_keys",
    "coordinate_spelling_variants",
    "datasource_silences",
    "name_variants",
    "profile_raw_columns",
    "reconcile_uploads",
    "region_conflicts",
    "resent_uploads",
]
