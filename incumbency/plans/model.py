"""Learning stage: labelled set, temporal split, target rates, level lumping, logistic and
boosted fits, isotonic calibration and the saved scoring bundle.

Every table here is one row per probe (an award observed at a date), so it is small next to
the award history; the heavy work (features, labels) happens upstream as DataFrame jobs and
is written once to the checkpoint folder. Fitting uses Spark ML estimators, which train on
the partitioned rows; only model parameters and the small level tables reach the driver.
"""

from __future__ import annotations

import os
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incumbency.config import DEFAULT, Config
from incumbency.functions.calendar import fiscal_year
from incumbency.plans.features import FEATURE_FIELDS, PRIOR, stored_context, assemble, with_rule_score
from incumbency.plans.linkage import follow_on
from incumbency.plans.protests import protest_table
from incumbency.session import checkpoint_dir, materialize
from incumbency.sources.tables import read_protest_cases, table_path

KEY = ["award_key", "as_of"]

# Numeric model inputs as they come out of the feature table.
NUMERIC = [
    "duration_years", "elapsed_years", "log_spend_per_year", "log_ceiling",
    "projected_ceiling_use", "actions_per_year",
    "inc_log_obligated_3y", "inc_awards_3y", "inc_offices_3y", "inc_office_awards_3y",
    "inc_office_obligated_3y", "office_awards_3y", "office_obligated_3y",
    "office_sector_vendors_3y", "inc_office_share_3y", "naics_hhi_3y", "naics_vendors_3y",
    "office_recompetes_prior", "office_changes_prior", "subagency_recompetes_prior",
    "subagency_changes_prior", "inc_recompetes_prior", "inc_retained_prior",
    "office_protests_3y", "office_protests_sustained_3y", "contract_protests",
    "offers", "heuristic_score",
]
# Dollar totals enter the models on a log scale.
LOG_SCALED = {"inc_office_obligated_3y", "office_obligated_3y"}
FLAGS = ["national_interest", "small_business", "is_8a", "is_sdvosb", "is_wosb", "is_hubzone"]
RATES = ["office_change_rate", "subagency_change_rate", "vendor_retain_rate"]
CATEGORICAL = ["set_aside_group", "pricing_group", "naics2", "psc_group", "extent_competed",
               "award_type", "vehicle", "commercial_item", "performance_based",
               "subcontracting_plan", "agency"]
# Features built from earlier labels; the ablation drops them.
LABEL_HISTORY = list(PRIOR) + RATES

SPLITS = ["train", "valid", "test"]
ALL_MODELS = ["logistic", "boosted", "no_history", "rule"]


# ------------------------------------------------------------------------ labelled set

def feature_rows(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT):
    """(awards, labels, features): the award table as far as features read it, one follow-on label per predecessor and
    the full feature row of every probe with its rule score, each stored once."""
    awards, pc = stored_context(spark, data_dir, cfg, FEATURE_FIELDS)
    labels = materialize(follow_on(awards, cfg))
    protests = protest_table(read_protest_cases(spark, data_dir))
    feats = materialize(with_rule_score(assemble(pc, awards, protests, labels, cfg)))
    return awards, labels, feats


def labelled(feats: DataFrame, labels: DataFrame, awards: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Training probes whose predecessor found a follow-on: ``changed`` is 1 when the
    follow-on went to another vendor. A follow-on that had started before the observation date
    was already known then and gives no row. ``fy`` is the predecessor's end fiscal year."""
    open_then = F.col("gap_days") >= -cfg.watch.lead_days
    lab = labels.filter(F.col("outcome").isin("retained", "changed") & open_then).select(
        F.col("pred_key").alias("award_key"), "outcome", "confidence")
    ends = awards.select("award_key", "end_date")
    rows = (feats.join(lab, "award_key").join(ends, "award_key")
            .filter(F.col("as_of") == F.date_sub("end_date", cfg.watch.lead_days)))
    return rows.withColumn("changed", (F.col("outcome") == "changed").cast("int")) \
        .withColumn("fy", fiscal_year(F.col("end_date")))


def with_split(rows: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """``split`` from the predecessor's fiscal year; rows outside the three periods drop."""
    m = cfg.model
    split = (F.when(F.col("fy").between(*m.train_years), "train")
             .when(F.col("fy") == m.valid_year, "valid")
             .when(F.col("fy") == m.test_year, "test"))
    return rows.withColumn("split", split).filter(F.col("split").isNotNull())


def split_counts(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                       F.avg("changed").alias("change_rate"))
            .orderBy(F.array_position(F.array(*[F.lit(s) for s in SPLITS]), F.col("split"))))


# ------------------------------------------------------------------ target-rate encoding

# Rate name: (events, outcomes) known before the observation date.
RATE_COUNTS = {
    "office_change_rate": ("office_changes_prior", "office_recompetes_prior"),
    "subagency_change_rate": ("subagency_changes_prior", "subagency_recompetes_prior"),
    "vendor_retain_rate": ("inc_retained_prior", "inc_recompetes_prior"),
}


def fit_rates(train: DataFrame) -> DataFrame:
    """One row: the share of training rows whose vendor changed; 0.5 without any."""
    return train.agg(F.coalesce(F.avg("changed"), F.lit(0.5)).alias("prior_change"))


def apply_rates(rows: DataFrame, prior: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Rates from outcomes known at each row's own observation date: (events + m * prior) /
    (outcomes + m), so thin histories sit near the prior. A row's own label enters only as one of
    all those in the prior, which is the same for every row."""
    m = cfg.model.smooth
    out = rows.crossJoin(F.broadcast(prior))  # one row
    for name, (events, outcomes) in RATE_COUNTS.items():
        mean = 1 - F.col("prior_change") if name == "vendor_retain_rate" else F.col("prior_change")
        out = out.withColumn(name, (F.coalesce(F.col(events), F.lit(0)) + m * mean)
                             / (F.coalesce(F.col(outcomes), F.lit(0)) + m))
    return out.drop("prior_change")


# ------------------------------------------------------------------------ level lumping

def fit_levels(train: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Kept levels per categorical column: those with at least ``min_level_rows`` training
    rows. Long format (column, level, rows); its size is bounded by the training rows
    divided by the minimum, times the number of columns."""
    parts = [train.filter(F.col(c).isNotNull())
             .groupBy(F.col(c).cast("string").alias("level")).agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("column", F.lit(c)) for c in CATEGORICAL]
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    return allv.filter(F.col("rows") >= cfg.model.min_level_rows).select("column", "level", "rows")


def level_map(levels: DataFrame) -> dict[str, list[str]]:
    """Kept levels to the driver (bounded, see ``fit_levels``), sorted per column."""
    out: dict[str, list[str]] = {c: [] for c in CATEGORICAL}
    for r in levels.orderBy("column", "level").collect():
        out[r["column"]].append(r["level"])
    return out


def apply_levels(rows: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """Each categorical column as its kept level, ``OTHER`` for rare ones, ``NA`` for missing."""
    for c in CATEGORICAL:
        v = F.col(c).cast("string")
        rows = rows.withColumn(c, F.when(v.isNull(), "NA")
                               .when(v.isin(levels[c]) if levels[c] else F.lit(False), v)
                               .otherwise("OTHER"))
    return rows


# --------------------------------------------------------------------------- design

def numeric_expr(c: str) -> F.Column:
    x = F.col(c).cast("double")
    if c in LOG_SCALED:
        x = F.log1p(F.greatest(x, F.lit(0.0)))
    return F.coalesce(x, F.lit(0.0))


def design_names(levels: dict[str, list[str]], drop: list[str] | None = None) -> list[tuple[str, str, object]]:
    """Design columns as (name, source feature, level or None)."""
    drop = set(drop or [])
    out = [(f"n__{c}", c, None) for c in NUMERIC + RATES if c not in drop]
    out += [("n__offers_missing", "offers", None)]
    out += [(f"b__{c}", c, None) for c in FLAGS]
    for c in CATEGORICAL:
        for i, lv in enumerate(levels[c] + ["OTHER", "NA"]):
            out.append((f"c__{c}__{i}", c, lv))
    return out


def design(rows: DataFrame, levels: dict[str, list[str]], drop: list[str] | None = None) -> DataFrame:
    """Model columns: numerics (nulls to 0, plus an offers-missing flag), flags as 0/1 and
    one indicator per kept level, ``OTHER`` and ``NA``."""
    cols = []
    for name, src, lv in design_names(levels, drop):
        if name == "n__offers_missing":
            cols.append(F.col("offers").isNull().cast("double").alias(name))
        elif name.startswith("n__"):
            cols.append(numeric_expr(src).alias(name))
        elif name.startswith("b__"):
            cols.append(F.coalesce(F.col(src).cast("double"), F.lit(0.0)).alias(name))
        else:
            cols.append((F.col(src) == F.lit(lv)).cast("double").alias(name))
    return rows.select("*", *cols)


def scale_stats(train_design: DataFrame, names: list[str]) -> dict[str, tuple[float, float]]:
    """Training mean and standard deviation of each numeric design column (one pass)."""
    num = [n for n in names if n.startswith("n__")]
    aggs = []
    for n in num:
        aggs += [F.avg(n).alias(n + "__m"), F.stddev_pop(n).alias(n + "__s")]
    r = train_design.agg(*aggs).first()
    return {n: (r[n + "__m"] or 0.0, r[n + "__s"] or 0.0) for n in num}


def scaled(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    for n, (m, s) in stats.items():
        df = df.withColumn(n, (F.col(n) - F.lit(m)) / F.lit(s if s > 0 else 1.0))
    return df


# --------------------------------------------------------------------------- fitting

def positive_probability(df: DataFrame, out: str) -> DataFrame:
    return df.withColumn(out, vector_to_array(F.col("probability"))[1])


def predicted(df: DataFrame, model: PipelineModel, out: str) -> DataFrame:
    """``df`` plus the model's probability of a vendor change."""
    return positive_probability(model.transform(df).drop("x", "rawPrediction", "prediction"), out).drop("probability")


def fit_logistic(train: DataFrame, names: list[str], cfg: Config = DEFAULT) -> PipelineModel:
    """L2 logistic regression; the penalty matches an inverse strength ``logistic_c`` on the
    summed log loss, i.e. ``1 / (c * n)`` on Spark's averaged loss."""
    n = train.count()
    lr = LogisticRegression(featuresCol="x", labelCol="changed", regParam=1.0 / (cfg.model.logistic_c * max(n, 1)),
                            elasticNetParam=0.0, standardization=False, maxIter=200)
    return Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="x"), lr]).fit(train)


def rounds_to_keep(losses: list[float], patience: int) -> int:
    """Boosting rounds to keep: the round of lowest validation loss, scanning until
    ``patience`` rounds pass without a new lowest."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        elif i - best >= patience:
            break
    return best + 1


def next_rounds(rounds: int, keep: int, patience: int, most: int) -> int:
    """Rounds of the next, longer ensemble when the best of ``rounds`` is ``keep``: just enough to
    settle an early best round, else twice as many."""
    return min(most, keep + patience if 2 * keep <= rounds else 2 * rounds)


def fit_boosted(train_and_valid: DataFrame, names: list[str], cfg: Config = DEFAULT) -> PipelineModel:
    """Gradient-boosted trees fitted on the training years with early stopping on the
    validation year (rows flagged ``is_valid``).

    The ensemble is grown in steps up to ``gbt_max_iter`` rounds until the
    validation log loss (read from the model after every round) has gone ``gbt_patience``
    rounds without a new lowest. The model keeps its trees up to that lowest."""
    m = cfg.model
    asm = VectorAssembler(inputCols=names, outputCol="x")
    # every round runs a job per tree level, and each job ships the plan of its input: store the vectors
    x = materialize(asm.transform(train_and_valid).select("x", "changed", "is_valid"))
    train, valid = x.filter(~F.col("is_valid")), x.filter(F.col("is_valid"))

    def fit(rounds: int) -> GBTClassificationModel:
        gbt = GBTClassifier(featuresCol="x", labelCol="changed", maxIter=rounds,
                            stepSize=m.gbt_step, maxDepth=m.gbt_max_depth,
                            minInstancesPerNode=m.gbt_min_instances,
                            subsamplingRate=m.gbt_subsample, seed=m.seed)
        return Pipeline(stages=[gbt]).fit(train).stages[-1]

    if valid.limit(1).count() == 0:
        return PipelineModel([asm, fit(m.gbt_max_iter)])
    rounds = min(m.gbt_max_iter, m.gbt_patience + m.gbt_patience // 3 + 1)
    while True:
        full = fit(rounds)
        losses = list(full.evaluateEachIteration(valid))
        keep = rounds_to_keep(losses, m.gbt_patience)
        if keep + m.gbt_patience <= len(losses) or rounds >= m.gbt_max_iter:
            return PipelineModel([asm, first_trees(full, keep)])
        rounds = next_rounds(rounds, keep, m.gbt_patience, m.gbt_max_iter)


def first_trees(model: GBTClassificationModel, count: int) -> GBTClassificationModel:
    """The model as it was after ``count`` rounds."""
    grown, jvm = model._java_obj, SparkSession.getActiveSession()._jvm
    gateway = SparkSession.getActiveSession().sparkContext._gateway
    trees = gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, count)
    weights = gateway.new_array(jvm.double, count)
    for i, (tree, weight) in enumerate(zip(grown.trees()[:count], grown.treeWeights()[:count])):
        trees[i], weights[i] = tree, weight
    short = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        grown.uid(), trees, weights, grown.numFeatures(), grown.numClasses())
    return model._copyValues(GBTClassificationModel(short))


def fit_isotonic(valid: DataFrame, score: str):
    """Increasing step map from a raw score to a probability, fitted on the validation year;
    scores beyond the fitted range take the end values."""
    return IsotonicRegression(featuresCol=score, labelCol="changed", predictionCol="_iso",
                              isotonic=True).fit(valid.select(score, "changed"))


def calibrate(df: DataFrame, iso, score: str, out: str) -> DataFrame:
    return iso.copy({iso.featuresCol: score, iso.predictionCol: out}).transform(df)


# ------------------------------------------------------------------------- the run

class TrainingRun:
    """One training run over a folder of tables: every stage is computed once and kept.

    Attributes after ``fit()``: ``rows`` (labelled, split, rates and levels applied, design
    columns), ``names`` (design columns), ``logistic``, ``boosted``, ``boosted_no_history``,
    ``iso_boosted``, ``iso_rule``, ``iso_no_history``, ``scored`` (every split with each
    model's scores and calibrated probabilities).
    """

    def __init__(self, spark: SparkSession, data_dir: str, cfg: Config = DEFAULT,
                 tables: tuple[DataFrame, DataFrame, DataFrame] | None = None):
        """``tables``: stored awards, labels and features to use instead of those of ``data_dir``."""
        self.spark, self.data_dir, self.cfg, self.tables = spark, data_dir, cfg, tables
        self._scores: dict[tuple[str, ...], DataFrame] = {}

    # stages -------------------------------------------------------------------------
    def prepared(self):
        if not hasattr(self, "rows"):
            awards, labels, feats = self.tables or feature_rows(self.spark, self.data_dir, self.cfg)
            self.awards, self.labels, self.feats = awards, labels, feats
            split = materialize(with_split(labelled(feats, labels, awards, self.cfg), self.cfg))
            self.split_rows = split
            train = split.filter(F.col("split") == "train")
            self.rates = materialize(fit_rates(train))
            self.levels_df = materialize(fit_levels(train, self.cfg))
            self.levels = level_map(self.levels_df)
            rows = apply_levels(apply_rates(split, self.rates, self.cfg), self.levels)
            self.names_all = [n for n, _, _ in design_names(self.levels)]
            self.names_no_history = [n for n, _, _ in design_names(self.levels, LABEL_HISTORY)]
            d = design(rows, self.levels)
            self.stats = scale_stats(d.filter(F.col("split") == "train"), self.names_all)
            self.rows = materialize(scaled(d, self.stats).withColumn(
                "is_valid", F.col("split") == "valid"))
        return self

    def fit_published(self):
        """Only the model that is published: boosted trees and their calibrator."""
        if not hasattr(self, "iso_boosted"):
            rows = self.prepared().rows
            self.boosted = fit_boosted(rows.filter(F.col("split").isin("train", "valid")), self.names_all, self.cfg)
            self.iso_boosted = fit_isotonic(predicted(self._valid(), self.boosted, "score_boosted"), "score_boosted")
        return self

    def scores(self, *models: str) -> DataFrame:
        """Labelled rows with the scores of the named models (of ``ALL_MODELS``). A model is fitted when
        its scores are first asked for."""
        for known, table in self._scores.items():
            if set(models) <= set(known):
                return table
        s = self.prepared().rows
        for name in models:
            s = getattr(self, f"_add_{name}")(s)
        self._scores[models] = materialize(s)
        return self._scores[models]

    def _valid(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "valid")

    def _add_logistic(self, s: DataFrame) -> DataFrame:
        if not hasattr(self, "logistic"):
            self.logistic = fit_logistic(self.rows.filter(F.col("split") == "train"), self.names_all, self.cfg)
        return predicted(s, self.logistic, "p_logistic")

    def _add_boosted(self, s: DataFrame) -> DataFrame:
        self.fit_published()
        return calibrate(predicted(s, self.boosted, "score_boosted"), self.iso_boosted, "score_boosted", "p_boosted")

    def _add_no_history(self, s: DataFrame) -> DataFrame:
        if not hasattr(self, "iso_no_history"):
            tv = self.rows.filter(F.col("split").isin("train", "valid"))
            self.boosted_no_history = fit_boosted(tv, self.names_no_history, self.cfg)
            self.iso_no_history = fit_isotonic(
                predicted(self._valid(), self.boosted_no_history, "score_no_history"), "score_no_history")
        return calibrate(predicted(s, self.boosted_no_history, "score_no_history"), self.iso_no_history,
                         "score_no_history", "p_no_history")

    def _add_rule(self, s: DataFrame) -> DataFrame:
        score = F.col("heuristic_score") / 100.0
        if not hasattr(self, "iso_rule"):
            self.iso_rule = fit_isotonic(self._valid().withColumn("score_rule", score), "score_rule")
        return calibrate(s.withColumn("score_rule", score), self.iso_rule, "score_rule", "p_rule_calibrated")

    def fit(self):
        """Every model, with all scores in ``scored``."""
        self.scored = self.scores(*ALL_MODELS)
        return self

    # bundle -------------------------------------------------------------------------
    def save(self, path: str) -> str:
        """Write the scoring bundle: boosted model, its calibrator, the level table, target
        rates and scaling statistics."""
        self.fit_published()
        self.boosted.write().save(f"{path}/boosted")
        self.iso_boosted.write().save(f"{path}/isotonic")
        self.levels_df.write.parquet(f"{path}/levels")
        self.rates.write.parquet(f"{path}/rates")
        stats = [(n, float(m), float(s)) for n, (m, s) in self.stats.items()]
        self.spark.createDataFrame(stats, "name string, mean double, sd double") \
            .write.parquet(f"{path}/scaling")
        return path


_RUNS: dict[tuple, TrainingRun] = {}


def _stored_state(spark: SparkSession, data_dir: str) -> tuple:
    """Names, sizes and times of the files a run reads; the files themselves are not opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [table_path(data_dir, t) for t in ("award_raw", "protest_cases")])
    return tuple(sorted(map(tuple, files.select("path", "length", "modificationTime").collect())))


def training_run(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> TrainingRun:
    """The training run of this session over the tables in ``data_dir`` as they are now; it is
    computed on first use and again when a table's files have changed."""
    key = (spark.sparkContext.applicationId, _stored_state(spark, data_dir), cfg)
    if key not in _RUNS:
        _RUNS[key] = TrainingRun(spark, data_dir, cfg)
    return _RUNS[key]


def new_bundle_path(spark: SparkSession) -> str:
    """A fresh folder for a saved bundle under the session's shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"bundle-{uuid.uuid4().hex}")


# --------------------------------------------------------------------------- queries

def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled re-competitions with their split: train FY2019-23, validation FY2024,
    test FY2025 (by the predecessor's end fiscal year)."""
    r = training_run(spark, data_dir).prepared().split_rows
    return r.select(*KEY, "fy", "split", "outcome", "confidence", "changed")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and base change rate per split."""
    return split_counts(training_run(spark, data_dir).prepared().split_rows)


def smoothed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Office and sub-agency change rates and vendor retain rates from the outcomes known at
    each labelled row's observation date, shrunk toward their mean."""
    run = training_run(spark, data_dir).prepared()
    return apply_rates(run.split_rows, run.rates, run.cfg).select(
        *KEY, "split", "office_code", "sub_agency_code", "vendor_id", *RATES)


def level_lumping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical levels after lumping: kept levels fitted on training rows, rare ones to
    OTHER and missing to NA, applied to every labelled row."""
    run = training_run(spark, data_dir).prepared()
    return apply_levels(run.split_rows, run.levels).select(*KEY, "split", *CATEGORICAL)


def _predictions(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*KEY, "split", "changed", *cols)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic-model probability of a vendor change for every labelled row."""
    return _predictions(training_run(spark, data_dir).scores("logistic"), ["p_logistic"])


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-trees raw score for every labelled row (boosting stopped on the validation
    year)."""
    return _predictions(training_run(spark, data_dir).scores("boosted"), ["score_boosted"])


def calibrate_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted raw scores mapped to probabilities by the validation-year isotonic fit."""
    return _predictions(training_run(spark, data_dir).scores("boosted"), ["score_boosted", "p_boosted"])


def calibrate_rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule score divided by 100 and its isotonic calibration on the validation year."""
    return _predictions(training_run(spark, data_dir).scores("rule"),
                        ["heuristic_score", "score_rule", "p_rule_calibrated"])
