"""Warehouse maintenance: deletes, repairs, calendar extension, clustering, import and export."""

from tripstar.plans.upkeep.calendar import extend_calendar
from tripstar.plans.upkeep.daily import maintain_warehouse
from tripstar.plans.upkeep.deletes import cascade_delete, prune_unused_members
from tripstar.plans.upkeep.export import export_trips_csv
from tripstar.plans.upkeep.imports import merge_imported_warehouse
from tripstar.plans.upkeep.layout import clustered_write
from tripstar.plans.upkeep.repairs import deduplicate_facts, merge_duplicate_locations
from tripstar.plans.upkeep.undo import undo_resent_uploads, undo_uploads

__all__ = [
    "cascade_delete",
    "clustered_write",
    "deduplicate_facts",
    "export_trips_csv",
    "extend_calendar",
    "maintain_warehouse",
    "merge_duplicate_locations",
    "merge_imported_warehouse",
    "prune_unused_members",
    "undo_resent_uploads",
    "undo_uploads",
]
