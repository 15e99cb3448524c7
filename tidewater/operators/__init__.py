"""DataFrame -> DataFrame building blocks shared by the jobs."""

from tidewater.operators.aggregates import count_per_period, median_of_counts, period_average
from tidewater.operators.joins import broadcast_if_small
from tidewater.operators.quality import check_constraints, require_columns
from tidewater.operators.ranking import first_per_key, rank_in_group, top_labels

__all__ = ["count_per_period", "median_of_counts", "period_average", "broadcast_if_small",
           "check_constraints", "require_columns", "first_per_key", "rank_in_group", "top_labels"]
