"""Every threshold and date window of the workload, in one place."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass, field

# Key prefix of contract awards; IDV keys and anything else are not contracts.
CONTRACT_KEY_PREFIX = "CONT_AWD_"


@dataclass(frozen=True)
class ScopeConfig:
    """Which ended contracts are studied and which later awards may replace them."""

    min_value: float = 5_000_000.0
    window_start: dt.date = dt.date(2018, 10, 1)
    window_end: dt.date = dt.date(2025, 9, 30)
    min_duration_days: int = 180
    # candidate follow-on must start in [end - before, end + after]
    succ_days_before_end: int = 270
    succ_days_after_end: int = 365
    # and more than this many days after the predecessor's own base date
    succ_min_days_after_base: int = 180
    max_abs_log_size_ratio: float = math.log(10)
    # width in days of the time buckets that block the candidate join
    block_days: int = 128


@dataclass(frozen=True)
class MatchConfig:
    """Record-linkage thresholds of the follow-on matcher."""

    min_cosine: float = 0.30
    min_words: int = 3
    min_score: float = 2.0
    high_score: float = 3.0
    high_margin: float = 0.75
    no_rival_margin: float = 10.0
    min_df: int = 2
    max_df_share: float = 0.5


@dataclass(frozen=True)
class WatchConfig:
    """Live watchlist parameters."""

    as_of: dt.date = dt.date(2026, 12, 18)
    target_start: dt.date = dt.date(2026, 10, 1)
    target_end: dt.date = dt.date(2027, 9, 30)
    min_value: float = 5_000_000.0
    min_duration_days: int = 180
    lead_days: int = 180
    shrink_floor: float = 0.8


@dataclass(frozen=True)
class ModelConfig:
    """Temporal split, smoothing and model settings."""

    train_years: tuple[int, int] = (2019, 2023)
    valid_year: int = 2024
    test_year: int = 2025
    smooth: float = 10.0
    min_level_rows: int = 50
    seed: int = 2027
    logistic_c: float = 0.5
    gbt_max_iter: int = 3000
    gbt_step: float = 0.05
    gbt_max_depth: int = 5
    gbt_min_instances: int = 80
    gbt_subsample: float = 0.8
    # boosting stops once this many rounds bring no new lowest validation loss
    gbt_patience: int = 150
    bootstrap_reps: int = 1000
    ece_bins: int = 10
    subgroup_min_rows: int = 100
    top_agencies: int = 8


@dataclass(frozen=True)
class Config:
    scope: ScopeConfig = field(default_factory=ScopeConfig)
    match: MatchConfig = field(default_factory=MatchConfig)
    watch: WatchConfig = field(default_factory=WatchConfig)
    model: ModelConfig = field(default_factory=ModelConfig)
    history_years: int = 3
    first_fiscal_year: int = 2012
    last_fiscal_year: int = 2026


DEFAULT = Config()
