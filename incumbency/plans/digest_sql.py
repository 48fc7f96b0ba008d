"""DuckDB statements of what the digest queries return, used as checks."""

_CUR = """
cur AS (SELECT max(snapshot_date) AS d FROM watchlist_history),
prev AS (SELECT max(snapshot_date) AS d FROM watchlist_history WHERE snapshot_date < (SELECT d FROM cur)),
now AS (SELECT * FROM watchlist_history WHERE snapshot_date = (SELECT d FROM cur)),
before AS (SELECT * FROM watchlist_history WHERE snapshot_date = (SELECT d FROM prev))
"""

DIGEST_TOTALS_SQL = "WITH " + _CUR + """
SELECT count(*) AS contracts, round_even(coalesce(sum(obligated), 0) / 1e9, 1) AS obligated_b,
       CAST(round_even(coalesce(sum(p_change), 0), 0) AS BIGINT) AS expected_changes
FROM now
"""

ENDING_SOON_TOP_SQL = "WITH " + _CUR + """
SELECT CAST(row_number() OVER (ORDER BY days_to_end, award_key) AS INTEGER) AS pos, piid,
       recipient_name, end_date, round_even(obligated / 1e6, 1) AS obligated_m,
       round_even(p_change, 3) AS p_change
FROM now WHERE risk_band = 'Top 5%' AND days_to_end BETWEEN 0 AND 90
ORDER BY days_to_end, award_key LIMIT 10
"""

NEW_TO_TOP_BAND_SQL = "WITH " + _CUR + """
SELECT CAST(row_number() OVER (ORDER BY p_change DESC, award_key) AS INTEGER) AS pos, piid,
       award_key, p_change
FROM now
WHERE risk_band = 'Top 5%' AND (SELECT d FROM prev) IS NOT NULL
  AND piid NOT IN (SELECT piid FROM before WHERE risk_band = 'Top 5%' AND piid IS NOT NULL)
ORDER BY p_change DESC, award_key LIMIT 10
"""

BIGGEST_MOVES_SQL = "WITH " + _CUR + """
, pairs AS (SELECT n.piid, n.award_key, n.p_change - b.p_change AS delta
            FROM now n JOIN before b ON n.piid = b.piid)
, top AS (SELECT *, row_number() OVER (ORDER BY abs(delta) DESC, award_key) AS pos
          FROM pairs ORDER BY abs(delta) DESC, award_key LIMIT 10)
SELECT CAST(pos AS INTEGER) AS pos, piid, award_key, round_even(delta, 3) AS delta
FROM top WHERE abs(delta) >= 0.02
"""

SNAPSHOT_CHURN_SQL = """
WITH d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
           FROM (SELECT DISTINCT snapshot_date FROM watchlist_history))
SELECT d.snapshot_date, d.previous_date,
       (SELECT count(*) FROM watchlist_history p WHERE p.snapshot_date = d.previous_date
          AND p.piid NOT IN (SELECT c.piid FROM watchlist_history c
                             WHERE c.snapshot_date = d.snapshot_date AND c.piid IS NOT NULL)) AS dropped_off,
       (SELECT count(*) FROM watchlist_history c WHERE c.snapshot_date = d.snapshot_date
          AND c.piid NOT IN (SELECT p.piid FROM watchlist_history p
                             WHERE p.snapshot_date = d.previous_date AND p.piid IS NOT NULL)) AS added
FROM d WHERE d.previous_date IS NOT NULL
"""

DIGEST_ROW_VIEW_SQL = "WITH " + _CUR + """
SELECT award_key, piid, recipient_name AS incumbent, agency, office,
       strftime(end_date, '%Y-%m-%d') AS end_date, round_even(obligated / 1e6, 1) AS obligated_m,
       round_even(p_change, 3) AS p_change, reason_1 AS top_driver, permalink AS link
FROM now
"""

SCORE_HISTORY_SQL = """
WITH h AS (SELECT DISTINCT ON (award_key, snapshot_date) * FROM watchlist_history)
SELECT award_key, snapshot_date, p_change,
       lag(p_change) OVER w AS prev_p_change,
       p_change - lag(p_change) OVER w AS delta,
       CASE WHEN lag(snapshot_date) OVER w IS NULL THEN NULL
            ELSE risk_band IS DISTINCT FROM lag(risk_band) OVER w END AS band_changed
FROM h WINDOW w AS (PARTITION BY award_key ORDER BY snapshot_date)
"""
