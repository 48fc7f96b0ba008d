"""Point-in-time features for every probe (award, as_of).

Training probes are ended in-scope contracts observed 180 days before their end; watch
probes are live contracts ending in the target year observed at the run date. Both go
through the same feature code, and every history feature counts only facts dated before the
probe's ``as_of``, so a finished contract and a live one read the same way.

History windows are trailing calendar years and run on the as-of operators (prefix sums
and sweeps over per-day streams), not on range joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incumbency.config import DEFAULT, Config
from incumbency.functions.calendar import years_before
from incumbency.functions.votes import (
    WEIGHTS,
    vote_ceiling,
    vote_churn,
    vote_climate,
    vote_offers,
    vote_posture,
    vote_protests,
    weighted_score,
)
from incumbency.operators.asof import (
    MONEY,
    trailing_distinct,
    trailing_sum_of_squares,
    trailing_sums,
)
from incumbency.plans.awards import awards_from_dir, stored_awards
from incumbency.plans.candidates import in_scope, predecessors
from incumbency.plans.linkage import TEXT_FIELDS, follow_on
from incumbency.plans.protests import feed_start, protest_table
from incumbency.session import materialize
from incumbency.sources.tables import read_protest_cases

KEY = ["award_key", "as_of"]


# ------------------------------------------------------------------------------- probes

def training_probe_rows(awards: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Every predecessor observed ``lead_days`` before its end."""
    return predecessors(awards, cfg).select(
        "award_key", F.date_sub("end_date", cfg.watch.lead_days).alias("as_of"))


def watch_probe_rows(awards: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Live contracts ending in the target window, observed at the run date."""
    w = cfg.watch
    live = in_scope(awards, w.min_value, w.target_start, w.target_end, w.min_duration_days)
    return live.select("award_key", F.lit(w.as_of).alias("as_of"))


def probe_rows(awards: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    return training_probe_rows(awards, cfg).unionByName(watch_probe_rows(awards, cfg))


def training_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation date of each ended in-scope contract: 180 days before its end."""
    return training_probe_rows(awards_from_dir(spark, data_dir))


def watch_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live contracts ending in the target fiscal year, observed at the run date."""
    return watch_probe_rows(awards_from_dir(spark, data_dir))


def probe_context(probes: DataFrame, awards: DataFrame, years: int = 3) -> DataFrame:
    """Probes joined to their own award, plus the window start ``since``."""
    return (probes.join(awards, "award_key")
            .withColumn("since", years_before(F.col("as_of"), years)))


def stored_context(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT, columns: list[str] | None = None):
    """The award table and the probe context, each written once to the checkpoint folder.

    Every feature family joins both many times; reading them back as stored tables keeps
    each plan short and lets a lost executor resume from the stored copy. ``columns`` names the
    award columns to store, default all.
    """
    awards = stored_awards(spark, data_dir, columns)
    pc = materialize(probe_context(probe_rows(awards, cfg), awards, cfg.history_years))
    return awards, pc


# ---------------------------------------------------------------------- contract features

def set_aside_group(c) -> F.Column:
    return (F.when(c.isNull() | c.isin("NONE", "N/A"), "none")
            .when(c.startswith("8A"), "8a")
            .when(c.startswith("SDVOSB"), "sdvosb")
            .when(c.startswith("HZ"), "hubzone")
            .when(c.startswith("WOSB") | c.startswith("EDWOSB"), "wosb")
            .when(c.startswith("SBA") | c.startswith("SBP"), "small_business")
            .otherwise("other"))


def pricing_group(c) -> F.Column:
    return (F.when(c.isin("J", "K", "L", "M"), "fixed_price")
            .when(c.isin("R", "S", "T", "U", "V"), "cost_plus")
            .when(c.isin("Y", "Z"), "time_materials").otherwise("other"))


def contract_columns(pc: DataFrame, lead_days: int = 180) -> DataFrame:
    """Size, pace and category features of each probed contract, as rates."""
    s = F.coalesce(F.col("start_date"), F.col("base_date"))
    c = F.coalesce(F.col("potential_value"), F.col("obligated"))
    duration = F.greatest(F.date_diff(F.col("end_date"), s), F.lit(1)) / 365.25
    elapsed = F.greatest(F.date_diff(F.least(F.col("end_date"), F.date_add("as_of", lead_days)), s),
                         F.lit(90)) / 365.25
    psc1 = F.substring("psc", 1, 1)
    return pc.select(
        "*",
        duration.alias("duration_years"),
        elapsed.alias("elapsed_years"),
        F.log(F.greatest(F.col("obligated") / elapsed, F.lit(1.0))).alias("log_spend_per_year"),
        F.log(F.greatest(c, F.lit(1.0))).alias("log_ceiling"),
        F.least(F.col("obligated") / elapsed * duration / F.greatest(c, F.lit(1.0)), F.lit(3.0))
        .alias("projected_ceiling_use"),
        (F.coalesce(F.col("n_actions"), F.lit(0)) / elapsed).alias("actions_per_year"),
        set_aside_group(F.col("set_aside")).alias("set_aside_group"),
        pricing_group(F.col("pricing")).alias("pricing_group"),
        F.substring("naics", 1, 2).alias("naics2"),
        F.when(psc1.rlike("[0-9]"), "product").otherwise(psc1).alias("psc_group"),
    )


CONTRACT_FEATURES = ["duration_years", "elapsed_years", "log_spend_per_year", "log_ceiling",
                     "projected_ceiling_use", "actions_per_year", "set_aside_group",
                     "pricing_group", "naics2", "psc_group"]


def contract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract size, pace and category features per probe."""
    awards = awards_from_dir(spark, data_dir)
    pc = probe_context(probe_rows(awards), awards)
    return contract_columns(pc).select(*KEY, *CONTRACT_FEATURES)


# ----------------------------------------------------------------------- history features

# What the choice of probes and their history read of an award.
HISTORY_FIELDS = ["award_key", "vendor_id", "office_code", "naics", "psc", "base_date", "start_date", "end_date",
                  "obligated"]
# What the full feature row reads of an award, with what its label needs.
FEATURE_FIELDS = [*TEXT_FIELDS, "sub_agency_code", "solicitation_id", "offers", "agency", "n_actions", "set_aside", "pricing",
                  "extent_competed", "award_type", "parent_single_multiple", "commercial_item", "performance_based",
                  "subcontracting_plan", "national_interest", "business_size", "is_8a", "is_sdvosb", "is_wosb", "is_hubzone"]


def _facts(awards: DataFrame) -> DataFrame:
    return awards.select(
        "award_key", "vendor_id", "office_code", "naics", "base_date",
        F.substring("naics", 1, 2).alias("naics2"),
        F.col("obligated").cast(MONEY).alias("ob"), F.lit(1).cast("bigint").alias("one"))


def _own_in_window(pc: DataFrame) -> F.Column:
    return F.coalesce((F.col("base_date") >= F.col("since")) & (F.col("base_date") < F.col("as_of")),
                      F.lit(False))


def history_columns(pc: DataFrame, awards: DataFrame, years: int = 3) -> DataFrame:
    """Incumbent, office and market history of each probe over the trailing window."""
    facts = _facts(awards)
    base = pc.select(*KEY, "since", "vendor_id", "office_code", "naics",
                     F.substring("naics", 1, 2).alias("naics2"), "base_date",
                     F.col("obligated").cast(MONEY).alias("own_ob"))
    own = _own_in_window(base)
    base = base.withColumn("own_in", own)

    # Every window family reads the same narrow probe table and returns only its key and
    # outputs; the families are then joined on the probe key. Chaining them instead would
    # make each step re-read all earlier steps, and the plan would grow geometrically.
    def part(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.select(*KEY, *cols)

    # vendor: awards and dollars, minus the probe's own award
    f = facts.select("vendor_id", "base_date", F.col("ob").alias("v_ob"), F.col("one").alias("v_n"))
    parts = [part(trailing_sums(f, base, ["vendor_id"], "base_date", ["v_ob", "v_n"], "as_of",
                                "since"), ["v_ob", "v_n"])]
    # vendor at this office
    f = facts.select("vendor_id", "office_code", "base_date", F.col("ob").alias("vo_ob"),
                     F.col("one").alias("vo_n"))
    parts.append(part(trailing_sums(f, base, ["vendor_id", "office_code"], "base_date",
                                    ["vo_ob", "vo_n"], "as_of", "since"), ["vo_ob", "vo_n"]))
    # distinct offices of the vendor
    parts.append(part(trailing_distinct(facts, base, ["vendor_id"], "office_code", "base_date",
                                        "as_of", years, "v_offices"), ["v_offices"]))
    # office: awards and dollars, own award included
    f = facts.select("office_code", "base_date", F.col("ob").alias("o_ob"), F.col("one").alias("o_n"))
    parts.append(part(trailing_sums(f, base, ["office_code"], "base_date", ["o_ob", "o_n"],
                                    "as_of", "since"), ["o_ob", "o_n"]))
    # distinct vendors at the office in the probe's sector
    parts.append(part(trailing_distinct(facts, base, ["office_code", "naics2"], "vendor_id",
                                        "base_date", "as_of", years, "office_sector_vendors_3y"),
                      ["office_sector_vendors_3y"]))
    # market: per-vendor squared shares and vendor count in the industry
    parts.append(part(trailing_sum_of_squares(facts, base, ["naics"], "vendor_id", "base_date", "ob",
                                              "as_of", years, "m_sq", "m_sum"), ["m_sq", "m_sum"]))
    parts.append(part(trailing_distinct(facts, base, ["naics"], "vendor_id", "base_date", "as_of",
                                        years, "naics_vendors_3y"), ["naics_vendors_3y"]))
    h = base.select(*KEY, "office_code", "own_in", "own_ob")
    for p in parts:
        h = h.join(p, KEY)

    own_ob = F.when(F.col("own_in"), F.col("own_ob")).otherwise(F.lit(0).cast(MONEY))
    own_n = F.col("own_in").cast("bigint")
    own_office = F.col("own_in") & F.col("office_code").isNotNull()
    inc_ob = (F.col("v_ob") - own_ob).cast("double")
    inc_office_ob = (F.col("vo_ob") - F.when(own_office, own_ob).otherwise(F.lit(0).cast(MONEY)))
    inc_office_n = F.col("vo_n") - own_office.cast("bigint")
    office_ob = F.col("o_ob").cast("double")
    m_sum = F.col("m_sum").cast("double")
    return h.select(
        *KEY,
        F.log1p(inc_ob).alias("inc_log_obligated_3y"),
        (F.col("v_n") - own_n).cast("bigint").alias("inc_awards_3y"),
        (F.col("v_offices") - (own_office & (inc_office_n == 0)).cast("bigint"))
        .cast("bigint").alias("inc_offices_3y"),
        inc_office_n.cast("bigint").alias("inc_office_awards_3y"),
        inc_office_ob.cast("double").alias("inc_office_obligated_3y"),
        F.col("o_n").cast("bigint").alias("office_awards_3y"),
        office_ob.alias("office_obligated_3y"),
        F.col("office_sector_vendors_3y"),
        F.when(office_ob > 0, inc_office_ob.cast("double") / office_ob).otherwise(0.0)
        .alias("inc_office_share_3y"),
        F.when(m_sum != 0, 10000.0 * F.col("m_sq").cast("double") / (m_sum * m_sum))
        .otherwise(10000.0).alias("naics_hhi_3y"),
        F.col("naics_vendors_3y"),
    )


INCUMBENT = ["inc_log_obligated_3y", "inc_awards_3y", "inc_offices_3y", "inc_office_awards_3y",
             "inc_office_obligated_3y"]
OFFICE = ["office_awards_3y", "office_obligated_3y", "office_sector_vendors_3y",
          "inc_office_share_3y"]
MARKET = ["naics_hhi_3y", "naics_vendors_3y"]


def _history(spark, data_dir) -> DataFrame:
    awards, pc = stored_context(spark, data_dir, columns=HISTORY_FIELDS)
    return history_columns(pc, awards)


def incumbent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incumbent vendor's awards in the three years before each observation date."""
    return _history(spark, data_dir).select(*KEY, *INCUMBENT)


def office_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The buying office's activity and the incumbent's share of it before each probe."""
    return _history(spark, data_dir).select(*KEY, *OFFICE)


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor concentration (HHI) and vendor count of each probe's industry."""
    return _history(spark, data_dir).select(*KEY, *MARKET)


# ------------------------------------------------------------------------- prior outcomes

def outcome_events(labels: DataFrame, awards: DataFrame) -> DataFrame:
    """Past re-competitions with a follow-on, visible from the follow-on's base date."""
    p = awards.select(F.col("award_key").alias("pred_key"), "office_code", "sub_agency_code",
                      "vendor_id")
    s = awards.select(F.col("award_key").alias("succ_key"), F.col("base_date").alias("known_at"))
    return (labels.filter(F.col("outcome").isin("retained", "changed"))
            .join(p, "pred_key").join(s, "succ_key")
            .select("office_code", "sub_agency_code", "vendor_id", "known_at",
                    F.lit(1).cast("bigint").alias("n"),
                    (F.col("outcome") == "changed").cast("bigint").alias("chg")))


def prior_outcome_columns(pc: DataFrame, events: DataFrame) -> DataFrame:
    """Counts of earlier re-competitions and vendor changes known strictly before as_of."""
    base = pc.select(*KEY, "office_code", "sub_agency_code", "vendor_id")
    out = base.select(*KEY)
    for key, pre in [("office_code", "o"), ("sub_agency_code", "s"), ("vendor_id", "v")]:
        ev = events.select(key, "known_at", F.col("n").alias(f"{pre}_n"),
                           F.col("chg").alias(f"{pre}_chg"))
        cols = [f"{pre}_n", f"{pre}_chg"]
        got = trailing_sums(ev, base, [key], "known_at", cols, "as_of", None)
        out = out.join(got.select(*KEY, *cols), KEY)
    return out.select(
        *KEY,
        F.col("o_n").cast("bigint").alias("office_recompetes_prior"),
        F.col("o_chg").cast("bigint").alias("office_changes_prior"),
        F.col("s_n").cast("bigint").alias("subagency_recompetes_prior"),
        F.col("s_chg").cast("bigint").alias("subagency_changes_prior"),
        F.col("v_n").cast("bigint").alias("inc_recompetes_prior"),
        (F.col("v_n") - F.col("v_chg")).cast("bigint").alias("inc_retained_prior"),
    )


PRIOR = ["office_recompetes_prior", "office_changes_prior", "subagency_recompetes_prior",
         "subagency_changes_prior", "inc_recompetes_prior", "inc_retained_prior"]


def prior_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier re-competitions and vendor changes by office, sub-agency and vendor."""
    awards, pc = stored_context(spark, data_dir, columns=[*TEXT_FIELDS, "sub_agency_code"])
    return prior_outcome_columns(pc, outcome_events(follow_on(awards), awards))


# ------------------------------------------------------------------------ protest context

def protest_columns(pc: DataFrame, protests: DataFrame) -> DataFrame:
    """Protests at the probe's office and on its solicitation known at as_of: dated cases
    in the trailing window, undated ones once as_of reaches the feed start."""
    start = feed_start(protests)
    g = protests.withColumn("sus", (F.col("outcome") == "sustained").cast("bigint")) \
        .withColumn("n", F.lit(1).cast("bigint"))
    dated = g.filter(F.col("decision_date").isNotNull())
    undated = g.filter(F.col("decision_date").isNull())
    base = pc.select(*KEY, "since", "office_code", "solicitation_id").crossJoin(F.broadcast(start))
    reached = F.coalesce(F.col("as_of") >= F.col("feed_start"), F.lit(False))

    f = dated.select(F.col("office6").alias("office_code"), "decision_date",
                     F.col("n").alias("op_n"), F.col("sus").alias("op_sus"))
    out = trailing_sums(f, base, ["office_code"], "decision_date", ["op_n", "op_sus"], "as_of", "since")
    f = dated.select("solicitation_id", "decision_date", F.col("n").alias("cp_n"))
    sol = trailing_sums(f, base, ["solicitation_id"], "decision_date", ["cp_n"], "as_of", "since")
    out = out.join(sol.select(*KEY, "cp_n"), KEY)
    u_off = (undated.filter(F.col("office6").isNotNull()).groupBy(F.col("office6").alias("office_code"))
             .agg(F.sum("n").alias("uo_n"), F.sum("sus").alias("uo_sus")))
    u_sol = (undated.filter(F.col("solicitation_id").isNotNull()).groupBy("solicitation_id")
             .agg(F.sum("n").alias("us_n")))
    out = out.join(u_off, "office_code", "left").join(u_sol, "solicitation_id", "left")
    def add(c):
        return F.when(reached, F.coalesce(F.col(c), F.lit(0))).otherwise(0)
    return out.select(
        *KEY,
        (F.col("op_n") + add("uo_n")).cast("bigint").alias("office_protests_3y"),
        (F.col("op_sus") + add("uo_sus")).cast("bigint").alias("office_protests_sustained_3y"),
        (F.col("cp_n") + add("us_n")).cast("bigint").alias("contract_protests"),
    )


PROTESTS = ["office_protests_3y", "office_protests_sustained_3y", "contract_protests"]


def protest_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid protests at each probe's office and on its solicitation known at as_of."""
    awards, pc = stored_context(spark, data_dir)
    return protest_columns(pc, protest_table(read_protest_cases(spark, data_dir)))


# ------------------------------------------------------------------------------- assembly

CATEGORY_COLUMNS = ["vendor_id", "office_code", "sub_agency_code", "naics", "psc",
                    "solicitation_id", "offers", "agency"]


def assemble(pc: DataFrame, awards: DataFrame, protests: DataFrame, labels: DataFrame,
             cfg: Config = DEFAULT) -> DataFrame:
    """The full feature row per probe."""
    con = contract_columns(pc, cfg.watch.lead_days).select(
        *KEY, *CATEGORY_COLUMNS, *CONTRACT_FEATURES,
        F.coalesce("extent_competed", F.lit("UNK")).alias("extent_competed"),
        "award_type",
        F.coalesce("parent_single_multiple", F.lit("NONE")).alias("vehicle"),
        F.coalesce("commercial_item", F.lit("UNK")).alias("commercial_item"),
        F.coalesce("performance_based", F.lit("UNK")).alias("performance_based"),
        F.coalesce("subcontracting_plan", F.lit("UNK")).alias("subcontracting_plan"),
        F.col("national_interest").isNotNull().alias("national_interest"),
        (F.col("business_size") == "SMALL BUSINESS").alias("small_business"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ["is_8a", "is_sdvosb", "is_wosb", "is_hubzone"]],
    )
    hist = history_columns(pc, awards, cfg.history_years)
    prior = prior_outcome_columns(pc, outcome_events(labels, awards))
    prot = protest_columns(pc, protests)
    return con.join(hist, KEY).join(prior, KEY).join(prot, KEY)


def feature_table(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    awards, pc = stored_context(spark, data_dir, cfg, FEATURE_FIELDS)
    protests = protest_table(read_protest_cases(spark, data_dir))
    return assemble(pc, awards, protests, follow_on(awards, cfg), cfg)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full feature row per probe: contract, history, market, outcome and protest features."""
    return feature_table(spark, data_dir)


# ----------------------------------------------------------------------------- rule score

def with_rule_score(df: DataFrame) -> DataFrame:
    """Add ``heuristic_score`` and ``heuristic_signals`` from the weighted-vote rule."""
    votes = [
        (vote_offers(F.col("offers")), WEIGHTS["offers"]),
        (vote_ceiling(F.col("projected_ceiling_use")), WEIGHTS["ceiling"]),
        (vote_protests(F.col("contract_protests")), WEIGHTS["protests"]),
        (vote_climate(F.col("office_protests_3y"), F.col("office_protests_sustained_3y")),
         WEIGHTS["climate"]),
        (vote_churn(F.col("actions_per_year"), F.col("duration_years")), WEIGHTS["churn"]),
        (vote_posture(F.col("extent_competed")), WEIGHTS["posture"]),
    ]
    score, signals = weighted_score(votes)
    return df.withColumn("heuristic_score", score).withColumn("heuristic_signals", signals)


def rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vulnerability score of each probe from the fixed weighted-vote rule."""
    awards, pc = stored_context(spark, data_dir)
    con = contract_columns(pc).select(*KEY, "offers", "extent_competed", *CONTRACT_FEATURES)
    prot = protest_columns(pc, protest_table(read_protest_cases(spark, data_dir)))
    return with_rule_score(con.join(prot, KEY)).select(*KEY, "heuristic_score", "heuristic_signals")
