"""Readers for the raw and published tables, and writers for the outputs."""
from incumbency.sources.tables import (
    AWARD_RAW_COLUMNS,
    AWARD_RAW_SCHEMA,
    read_audit_reviews,
    read_award_csv,
    read_award_raw,
    read_award_raw_dir,
    read_protest_cases,
    read_radar_pull,
    read_table,
    read_watchlist_history,
    table_path,
)

__all__ = [
    "AWARD_RAW_COLUMNS", "AWARD_RAW_SCHEMA", "read_audit_reviews", "read_award_csv",
    "read_award_raw", "read_award_raw_dir", "read_protest_cases", "read_radar_pull",
    "read_table", "read_watchlist_history", "table_path",
    
]
