"""DuckDB statements of what the audit queries return, used as checks."""

AUDIT_BLIND_VIEW_SQL = """
SELECT round, score, desc_cosine, gap_days, office, pred_piid, pred_end, pred_obligated_m,
       pred_psc, pred_description, succ_piid, succ_start, succ_obligated_m, succ_psc, succ_description
FROM audit_reviews
"""

AUDIT_TALLY_SQL = """
WITH r AS (SELECT *, lower(trim(reviewer_verdict)) AS verdict FROM audit_reviews
           WHERE nullif(lower(trim(reviewer_verdict)), '') IS NOT NULL),
t AS (SELECT round, outcome, confidence, verdict, count(*) AS n FROM r GROUP BY ALL
      UNION ALL
      SELECT round, 'all', 'all', verdict, count(*) FROM r GROUP BY round, verdict)
SELECT *, n / sum(n) OVER (PARTITION BY round, outcome, confidence) AS share FROM t
"""

LABEL_AUDIT_AGREEMENT_SQL = """
WITH r AS (SELECT *, lower(trim(reviewer_verdict)) AS verdict FROM audit_reviews
           WHERE nullif(lower(trim(reviewer_verdict)), '') IS NOT NULL)
SELECT round, count(*) AS n_reviewed,
       avg(CASE WHEN verdict = 'same_requirement' THEN 1.0 ELSE 0.0 END) AS same_share,
       avg(CASE WHEN verdict = 'partial' THEN 1.0 ELSE 0.0 END) AS partial_share,
       avg(CASE WHEN confidence = 'high' THEN CASE WHEN verdict = 'same_requirement' THEN 1.0 ELSE 0.0 END END) AS high_same_share
FROM r GROUP BY round
"""
