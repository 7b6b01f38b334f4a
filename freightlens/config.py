"""Business parameters of the analytics jobs.

The defaults are the values the pipeline is specified with: the outlier
quantile, the model split, the forecast horizon, the inventory service level
and cost rates, and the carrier reallocation buffer and reliability weight.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    # quality and cleaning
    outlier_quantile: float = 0.995
    # late-delivery model
    test_months: int = 3
    validation_months: int = 3
    forest_trees: int = 120
    forest_min_leaf: int = 12
    forest_max_depth: int = 12
    recall_weight: float = 0.65
    seed: int = 42
    # demand forecast
    horizon_weeks: int = 12
    evaluation_weeks: int = 12
    boosting_rounds: int = 180
    boosting_rate: float = 0.06
    interval_z: float = 1.28
    sparse_ratio: float = 0.55
    # Count the time index from each frame's own first week (training, test and future
    # rows separately) instead of from the first week overall.
    restart_time_index: bool = False
    # inventory policy
    service_z: float = 1.6448536  # standard normal quantile at 95 % service
    holding_cost_rate: float = 0.22
    ordering_cost: float = 95.0
    stockout_cost: float = 45.0
    min_weeks_for_policy: int = 8
    # carrier reallocation
    capacity_buffer: float = 1.15
    reliability_weight: float = 0.18


DEFAULT = Params()
