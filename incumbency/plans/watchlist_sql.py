"""DuckDB statements of what the published-watchlist queries return, used as checks."""

_NOW = "WITH now AS (SELECT * FROM watchlist_history WHERE snapshot_date = (SELECT max(snapshot_date) FROM watchlist_history))"

WATCH_RISK_BANDS_SQL = _NOW + """
, q AS (SELECT quantile_cont(score_raw, 0.5) AS q50, quantile_cont(score_raw, 0.8) AS q80,
               quantile_cont(score_raw, 0.95) AS q95 FROM now)
SELECT award_key, score_raw, CASE WHEN score_raw IS NULL THEN NULL
    WHEN score_raw >= q95 THEN 'Top 5%' WHEN score_raw >= q80 THEN 'Elevated'
    WHEN score_raw >= q50 THEN 'Typical' ELSE 'Low' END AS band
FROM now, q
"""

WATCH_RANK_SQL = _NOW + """
SELECT award_key, row_number() OVER (ORDER BY score_raw DESC NULLS LAST, award_key) AS rank, score_raw
FROM now
"""

SHRINK_GUARD_SQL = """
WITH c AS (SELECT snapshot_date, count(*) AS n FROM watchlist_history GROUP BY 1),
cur AS (SELECT max(snapshot_date) AS d FROM watchlist_history)
SELECT n_new, n_old, n_old IS NULL OR n_new >= 0.8 * n_old AS passed FROM (
    SELECT (SELECT n FROM c WHERE snapshot_date = (SELECT d FROM cur)) AS n_new,
           (SELECT n FROM c WHERE snapshot_date = (SELECT max(snapshot_date) FROM c
                                                   WHERE snapshot_date < (SELECT d FROM cur))) AS n_old)
"""

WATCH_TOTALS_SQL = """
SELECT snapshot_date, count(*) AS n_contracts, sum(obligated) AS obligated,
       avg(p_change) AS mean_p_change,
       count(*) FILTER (WHERE piid IN (SELECT contract FROM radar_pull WHERE contract IS NOT NULL)) AS radar_overlap
FROM watchlist_history GROUP BY snapshot_date
"""

RADAR_OVERLAP_SQL = _NOW + """
SELECT n.award_key, n.piid, r.n AS n_radar_queries
FROM now n JOIN (SELECT contract, count(*) AS n FROM radar_pull WHERE contract IS NOT NULL GROUP BY 1) r
  ON n.piid = r.contract
"""

DAYS_TO_END_SQL = _NOW + """
SELECT award_key, CAST(date_diff('day', snapshot_date, end_date) AS INTEGER) AS days FROM now
"""
