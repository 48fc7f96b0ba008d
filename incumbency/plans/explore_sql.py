"""DuckDB statements of what the exploration queries return, used as checks."""

_NOW = "WITH now AS (SELECT * FROM watchlist_history WHERE snapshot_date = (SELECT max(snapshot_date) FROM watchlist_history))"

WATCH_KPIS_SQL = _NOW + """
SELECT count(*) AS contracts, sum(p_change) AS expected_changes, sum(obligated) AS obligated,
       coalesce(sum(obligated) FILTER (WHERE risk_band = 'Top 5%'), 0) AS top_band_obligated
FROM now
"""

WATCH_FILTER_SQL = _NOW + """
SELECT award_key, piid, agency, risk_band, obligated FROM now WHERE obligated >= 5e6
"""

WATCH_SEARCH_SQL = _NOW + """
SELECT award_key, piid, recipient_name FROM now
"""

CONTRACT_LOOKUP_SQL = _NOW + """
SELECT award_key, piid, p_change, risk_band FROM now
WHERE upper(piid) IN (SELECT upper(trim(piid)) FROM now)
"""

AGENCY_LIST_SQL = _NOW + """
SELECT CAST(row_number() OVER (ORDER BY agency COLLATE "binary") AS INTEGER) AS pos, agency
FROM (SELECT DISTINCT agency FROM now WHERE agency IS NOT NULL)
"""

AGENCY_ROLLUP_SQL = _NOW + """
SELECT agency, count(*) AS contracts, sum(obligated) AS obligated,
       sum(p_change) AS expected_changes, sum(p_change) / count(*) AS change_rate
FROM now WHERE agency IS NOT NULL GROUP BY agency
ORDER BY expected_changes DESC, agency LIMIT 15
"""

MONTH_ROLLUP_SQL = _NOW + """
SELECT CAST(date_trunc('month', end_date) AS DATE) AS month, count(*) AS contracts,
       sum(p_change) AS expected_changes, sum(obligated) / 1e9 AS obligated_b
FROM now GROUP BY 1
"""

VENDOR_EXPOSURE_SQL = _NOW + """
SELECT vendor_id, count(*) AS contracts, sum(obligated) AS obligated,
       sum(p_change) AS expected_losses, count(*) FILTER (WHERE risk_band = 'Top 5%') AS top_band
FROM now GROUP BY vendor_id
"""
