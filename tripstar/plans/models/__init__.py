"""Models trained on warehouse data.

All models are fitted with grouped counts and sums, so a single job trains the models for every
region and the results are deterministic.
"""

from tripstar.plans.models.datasources import suggest_missing_datasources
from tripstar.plans.models.demand import forecast_region_demand
from tripstar.plans.models.outliers import score_unusual_trips
from tripstar.plans.models.regions import predict_missing_regions
from tripstar.plans.models.zones import cluster_origin_zones

__all__ = [
    "cluster_origin_zones",
    "forecast_region_demand",
    "predict_missing_regions",
    "score_unusual_trips",
    "suggest_missing_datasources",
]
