"""Record linkage of ended contracts to their follow-on awards, blind to vendor identity.

Descriptions are compared by TF-IDF cosine: each document is packed into one row of term
numbers and weights, and the cosine of a listed candidate pair is the sum of weight products
over the terms that its two documents share.
Eligible candidates are scored on requirement similarity, the best one per predecessor is
the follow-on, and only then is vendor identity read to label the outcome.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incumbency.config import DEFAULT, Config
from incumbency.functions.text import n_specific, unigrams_and_bigrams, word_tokens
from incumbency.plans.awards import awards_from_dir, stored_awards
from incumbency.plans.candidates import PAIR_FIELDS, paired_awards, pairs, predecessors
from incumbency.session import materialize


# What the comparison of two awards reads.
TEXT_FIELDS = [*PAIR_FIELDS, "description"]


def english_stop_words() -> list[str]:
    """Spark ML's built-in English stop-word list."""
    return list(StopWordsRemover.loadDefaultStopWords("english"))


# ------------------------------------------------------------------- specific descriptions

def informative(awards: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per award: number of distinct specific words and whether that reaches the minimum."""
    n = n_specific(F.col("description"))
    return awards.select("award_key", n.alias("n_specific")).withColumn(
        "informative", F.col("n_specific") >= cfg.match.min_words)


def informative_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each award's description has enough specific words for text matching."""
    return informative(awards_from_dir(spark, data_dir))


# ------------------------------------------------------------------------------ TF-IDF

def pair_documents(cands: DataFrame, awards: DataFrame) -> DataFrame:
    """Descriptions of every award named in a candidate pair (one row per award)."""
    keys = cands.select(F.explode(F.array("pred_key", "succ_key")).alias("award_key")).distinct()
    return descriptions(keys, awards)


def descriptions(keys: DataFrame, awards: DataFrame) -> DataFrame:
    return awards.join(keys, "award_key", "left_semi").select(
        F.col("award_key").alias("doc_id"), "description")


def document_terms(docs: DataFrame, stop_words: list[str]) -> DataFrame:
    """(doc_id, term) for every unigram and bigram of the word tokens left without stop words."""
    # stop words go through Spark ML's hash-set filter: long descriptions hold thousands of
    # tokens, and a per-token scan of the stop list would dominate the job
    words = docs.select("doc_id", word_tokens(F.col("description")).alias("_words"))
    kept = StopWordsRemover(inputCol="_words", outputCol="_kept", stopWords=sorted(set(stop_words)),
                            caseSensitive=True).transform(words)
    toks = kept.select("doc_id", unigrams_and_bigrams(F.col("_kept")).alias("terms"))
    # the inner explode would first filter out empty arrays, for which Spark splits the text into
    # words again for every bigram
    return toks.select("doc_id", F.explode_outer("terms").alias("term")).filter(F.col("term").isNotNull())


def tfidf(docs: DataFrame, cfg: Config = DEFAULT, stop_words: list[str] | None = None) -> DataFrame:
    """(doc_id, term, weight): unigrams and bigrams of word tokens with stop words removed;
    terms in fewer than ``min_df`` documents or more than ``max_df_share`` of them dropped;
    weight = (1 + ln tf) * (ln((1 + n) / (1 + df)) + 1), L2-normalised per document."""
    m = cfg.match
    stops = stop_words if stop_words is not None else english_stop_words()
    # texts are dealt out by document, so that their terms, many times the size, needn't be to be counted
    tf = document_terms(docs.repartition("doc_id"), stops).groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    n_docs = docs.agg(F.count(F.lit(1)).alias("n_docs"))
    vocab = (tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
             .crossJoin(F.broadcast(n_docs))  # one row
             .filter((F.col("df") >= m.min_df) & (F.col("df") <= F.col("n_docs") * m.max_df_share))
             .select("term", (F.log((1 + F.col("n_docs")) / (1 + F.col("df"))) + 1).alias("idf")))
    raw = tf.join(vocab, "term").select(
        "doc_id", "term", ((1 + F.log(F.col("tf").cast("double"))) * F.col("idf")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("doc_id")))
    return raw.select("doc_id", "term", (F.col("w") / norm).alias("weight"))


def description_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term weights of the descriptions of all awards that appear in a candidate pair."""
    awards = stored_awards(spark, data_dir, TEXT_FIELDS)
    return tfidf(descriptions(paired_awards(predecessors(awards), awards), awards))


def packed(weights: DataFrame) -> DataFrame:
    """One row per document: ``terms``, 64-bit numbers of its terms (odd for phrases), and their ``weights``.

    ``words`` and ``phrases`` hold what ``can_reach`` reads of either kind: 128 bits of which each term sets one,
    how many terms found their bit set (``hidden``), and the largest weight (``top``)."""
    number = F.xxhash64("term").bitwiseAND(F.lit(-2)) + F.contains("term", F.lit(" ")).cast("bigint")

    def marks(phrase: int) -> F.Column:
        bits = [F.coalesce(F.bit_or(F.expr(f"if((number & 3) = {half}, shiftleft(1L, cast(shiftright(number, 2) & 63 as int)), 0L)")),
                           F.lit(0)) for half in (phrase, phrase + 2)]
        mine = F.col("number").bitwiseAND(F.lit(1)) == phrase
        return F.struct(bits[0].alias("low"), bits[1].alias("high"), F.max(F.when(mine, F.col("weight")).otherwise(0.0)).alias("top"),
                        (F.count_if(mine) - F.bit_count(bits[0]) - F.bit_count(bits[1])).alias("hidden"))

    terms = F.collect_list(F.struct("number", "weight"))
    return weights.select("doc_id", number.alias("number"), "weight").groupBy("doc_id").agg(
        terms.alias("t"), marks(0).alias("words"), marks(1).alias("phrases")).select(
        "doc_id", F.col("t.number").alias("terms"), F.col("t.weight").alias("weights"), "words", "phrases")


def dot_product(a: str, b: str) -> F.Column:
    """Sum of weight products over the terms that two packed documents share; null without one."""
    def weight(name: str, term: F.Column) -> F.Column:
        return F.get(F.col(f"{name}.weights"), F.array_position(F.col(f"{name}.terms"), term).cast("int") - 1)

    return F.aggregate(F.array_intersect(f"{a}.terms", f"{b}.terms"), F.lit(0.0),
                       lambda total, term: total + weight(a, term) * weight(b, term))


def document() -> F.Column:
    """A packed document as one value."""
    return F.struct("terms", "weights", "words", "phrases")


def can_reach(a: str, b: str, least: float) -> F.Column:
    """False only for documents whose ``dot_product`` is below ``least``: they share at most as many terms as
    bits and hidden terms, and no term adds more than the product of the largest weights. It costs a small
    part of the product itself, and few pairs pass it."""
    def most(kind: str) -> F.Column:
        one, two = F.col(f"{a}.{kind}"), F.col(f"{b}.{kind}")
        shared = sum(F.bit_count(one[bits].bitwiseAND(two[bits])) for bits in ("low", "high"))
        return (shared + F.least(one["hidden"], two["hidden"])) * one["top"] * two["top"]

    enough = most("words") + most("phrases") >= least - 1e-6  # room for rounded sums
    return F.col(a).isNotNull() & F.col(b).isNotNull() & enough if least > 0 else F.lit(True)


def with_cosine(cands: DataFrame, weights: DataFrame) -> DataFrame:
    """Candidate pairs plus ``desc_cosine`` (0 when the descriptions share no term). A pair stays one
    row: both documents come to it whole and are multiplied there."""
    docs = materialize(packed(weights))

    def side(key: str, name: str) -> DataFrame:
        return docs.select(F.col("doc_id").alias(key), F.struct("terms", "weights").alias(name))

    return (cands.join(side("pred_key", "_a"), "pred_key", "left").join(side("succ_key", "_b"), "succ_key", "left")
            .withColumn("desc_cosine", F.coalesce(dot_product("_a", "_b"), F.lit(0.0))).drop("_a", "_b"))


def with_documents(awards: DataFrame, cfg: Config = DEFAULT, stop_words: list[str] | None = None) -> DataFrame:
    """The awards as the comparison reads them, stored once: with ``document``, the packed description
    (null where no term weighs anything), and ``informative``."""
    named = materialize(descriptions(paired_awards(predecessors(awards, cfg), awards, cfg), awards))
    docs = packed(tfidf(named, cfg, stop_words)).select(F.col("doc_id").alias("award_key"), document().alias("document"))
    clear = (n_specific("description") >= cfg.match.min_words).alias("informative")
    return materialize(awards.select(*PAIR_FIELDS, clear).join(docs, "award_key", "left"))


def compared_documents(docs: DataFrame, cfg: Config = DEFAULT, only_eligible: bool = False) -> DataFrame:
    """Every candidate pair of the ended contracts of ``with_documents``, with ``desc_cosine`` and whether the
    successor's description is informative (``clear``).

    Documents travel with their awards and are multiplied inside the join. With ``only_eligible``, pairs
    that can't be a follow-on never leave it."""
    cosine = F.coalesce(dot_product("p_document", "s_document"), F.lit(0.0))
    keep, quick = F.lit(True), None
    if only_eligible:
        elsewhere = F.coalesce(F.col("p_psc").rlike("^[A-Z]") & (F.col("p_pop_state") != F.col("s_pop_state")), F.lit(False))
        keep = F.col("p_informative") & F.col("s_informative") & ~elsewhere & (cosine >= cfg.match.min_cosine)
        quick = can_reach("p_document", "s_document", cfg.match.min_cosine)
    return pairs(predecessors(docs, cfg), docs, cfg, keep=keep, quick=quick,
                 more={"desc_cosine": cosine, "clear": F.col("s_informative")})


def compared(awards: DataFrame, cfg: Config = DEFAULT, stop_words: list[str] | None = None) -> DataFrame:
    """Every candidate pair of the ended contracts with the cosine of its descriptions."""
    return compared_documents(with_documents(awards, cfg, stop_words), cfg)


def pair_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description cosine of every candidate pair."""
    return compared(stored_awards(spark, data_dir, TEXT_FIELDS)).select("pred_key", "succ_key", "desc_cosine")


# ------------------------------------------------------------------------------ labels

def match_score(c: DataFrame) -> DataFrame:
    """Requirement similarity of a pair; an unknown class or industry flag earns no bonus."""
    ln10 = math.log(10)
    bonus = lambda flag: F.coalesce(flag.cast("double"), F.lit(0.0))
    score = (4.0 * F.col("desc_cosine")
             + bonus(F.col("psc_match"))
             + 0.5 * bonus(F.col("naics_match"))
             + 0.5 * bonus(F.col("pop_match") & F.col("is_service"))
             - 0.75 * F.abs("size_logratio") / ln10
             - 0.5 * F.abs(F.col("gap_days") - 30) / 365.0)
    return c.withColumn("score", score)


def eligible(c: DataFrame, informative_keys: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Both descriptions informative, cosine at least the minimum, and for services no
    conflicting place of performance."""
    ok = informative_keys.filter("informative").select("award_key")
    c = (c.join(ok.withColumnRenamed("award_key", "pred_key"), "pred_key", "left_semi")
         .join(ok.withColumnRenamed("award_key", "succ_key"), "succ_key", "left_semi"))
    return c.filter((F.col("desc_cosine") >= cfg.match.min_cosine)
                    & ~(F.col("is_service") & F.col("pop_conflict")))


PICK_FIELDS = ["succ_key", "score", "same_vendor", "desc_cosine", "psc_match", "naics_match",
               "gap_days", "size_logratio"]


def pick_follow_on(scored: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per predecessor: the best candidate (highest score, ties by successor key), the best
    score among candidates of the opposite vendor flag (rival), the margin over it (a fixed
    margin when there is no rival) and the candidate count, in one aggregation."""
    order = F.struct(F.col("score").isNull().alias("k0"), (-F.col("score")).alias("k1"),
                     F.col("succ_key").alias("k2"))
    g = scored.groupBy("pred_key").agg(
        F.min_by(F.struct(*PICK_FIELDS), order).alias("best"),
        F.max(F.when(F.col("same_vendor"), F.col("score"))).alias("_max_same"),
        F.max(F.when(~F.col("same_vendor"), F.col("score"))).alias("_max_other"),
        F.count(F.lit(1)).alias("n_candidates"),
    )
    rival = F.when(F.col("best.same_vendor"), F.col("_max_other")).otherwise(F.col("_max_same"))
    return g.select(
        "pred_key", *[F.col(f"best.{c}").alias(c) for c in PICK_FIELDS],
        rival.alias("rival_score"),
        F.coalesce(F.col("best.score") - rival, F.lit(cfg.match.no_rival_margin)).alias("margin"),
        "n_candidates")


def label_outcomes(preds: DataFrame, picks: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Every predecessor with its outcome: no follow-on when unmatched or the best score is
    below the minimum; retained when the follow-on went to the same vendor; else changed."""
    m = cfg.match
    lab = preds.select(F.col("award_key").alias("pred_key")).join(picks, "pred_key", "left")
    matched = F.coalesce(F.col("score") >= m.min_score, F.lit(False))
    same = F.coalesce(F.col("same_vendor"), F.lit(False))
    outcome = F.when(~matched, "no_follow_on").when(same, "retained").otherwise("changed")
    confidence = (F.when(matched & (F.col("score") >= m.high_score) & (F.col("margin") >= m.high_margin),
                         "high").when(matched, "medium").otherwise("none"))
    return lab.select(
        "pred_key", F.when(matched, F.col("succ_key")).alias("succ_key"),
        outcome.alias("outcome"), confidence.alias("confidence"), "score", "margin",
        "rival_score", F.col("n_candidates").cast("bigint").alias("n_candidates"),
        "desc_cosine", "psc_match", "naics_match", F.col("gap_days").cast("bigint").alias("gap_days"),
        "size_logratio")


def follow_on(awards: DataFrame, cfg: Config = DEFAULT,
              stop_words: list[str] | None = None) -> DataFrame:
    """The whole linkage stage from the typed award table to one label per predecessor."""
    docs = with_documents(awards, cfg, stop_words)
    return labels_from_eligible(compared_documents(docs, cfg, only_eligible=True), awards, cfg)


def labels_from(cands: DataFrame, awards: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """One label per predecessor from its compared candidate pairs."""
    return labels_from_eligible(eligible(cands, informative(awards, cfg), cfg), awards, cfg)


def labels_from_eligible(cands: DataFrame, awards: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """One label per predecessor from those of its candidate pairs that can be a follow-on."""
    return label_outcomes(predecessors(awards, cfg), pick_follow_on(match_score(cands), cfg), cfg)


def follow_on_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each predecessor's most plausible follow-on, labelled retained, changed or none."""
    return follow_on(stored_awards(spark, data_dir, TEXT_FIELDS))


def summary(labels: DataFrame) -> DataFrame:
    return labels.groupBy("outcome", "confidence").agg(F.count(F.lit(1)).alias("n"))


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predecessors by outcome and confidence."""
    return summary(follow_on_labels(spark, data_dir))


def sample_for_audit(labels: DataFrame, awards: DataFrame, n_per_outcome: int = 50,
                     seed: int = 317) -> DataFrame:
    """A reproducible stratified sample of matched pairs for manual review: per outcome,
    the first ``n_per_outcome`` predecessors in md5 order of key and seed, with both awards'
    facts (dollars in millions) and empty verdict columns.

    The per-outcome limit runs partially before the shuffle, so each outcome's task sees
    at most ``n_per_outcome`` rows per input partition.
    """
    w = Window.partitionBy("outcome").orderBy(F.md5(F.concat(F.col("pred_key"), F.lit(str(seed)))),
                                              F.col("pred_key"))
    s = (labels.filter(F.col("outcome").isin("retained", "changed"))
         .withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= n_per_outcome))
    p = awards.select(F.col("award_key").alias("pred_key"), F.col("office").alias("office"),
                      F.col("piid").alias("pred_piid"), F.col("end_date").alias("pred_end"),
                      F.col("recipient_name").alias("pred_vendor"),
                      F.round(F.col("obligated") / 1e6, 1).alias("pred_obligated_m"),
                      F.col("psc").alias("pred_psc"),
                      F.col("description").alias("pred_description"))
    n = awards.select(F.col("award_key").alias("succ_key"), F.col("piid").alias("succ_piid"),
                      F.col("base_date").alias("succ_start"),
                      F.col("recipient_name").alias("succ_vendor"),
                      F.round(F.col("obligated") / 1e6, 1).alias("succ_obligated_m"),
                      F.col("psc").alias("succ_psc"),
                      F.col("description").alias("succ_description"))
    out = s.join(p, "pred_key").join(n, "succ_key")
    return out.select(
        "outcome", "confidence", F.round("score", 2).alias("score"),
        F.round("desc_cosine", 2).alias("desc_cosine"), "gap_days", "office", "pred_piid",
        "pred_end", "pred_vendor", "pred_obligated_m", "pred_psc", "pred_description",
        "succ_piid", "succ_start", "succ_vendor", "succ_obligated_m", "succ_psc",
        "succ_description", F.lit(None).cast("string").alias("reviewer_verdict"),
        F.lit(None).cast("string").alias("reviewer_note"), "pred_key")


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified, reproducible sample of labelled pairs per outcome for manual review."""
    awards = stored_awards(spark, data_dir, [*TEXT_FIELDS, "office", "recipient_name"])
    return sample_for_audit(follow_on(awards), awards).drop("pred_key")


def retention_by_vendor(labels: DataFrame, awards: DataFrame) -> DataFrame:
    """Per incumbent vendor: ended contracts with a follow-on, how many it kept and lost, and
    its retention rate; vendors with no matched follow-on are left out."""
    lab = labels.filter(F.col("outcome").isin("retained", "changed"))
    inc = awards.select(F.col("award_key").alias("pred_key"), "vendor_id", "obligated")
    return (lab.join(inc, "pred_key")
            .groupBy("vendor_id")
            .agg(F.count(F.lit(1)).alias("recompeted"),
                 F.sum((F.col("outcome") == "retained").cast("bigint")).alias("retained"),
                 F.sum((F.col("outcome") == "changed").cast("bigint")).alias("lost"),
                 F.sum(F.when(F.col("outcome") == "changed", F.col("obligated")).otherwise(0.0))
                 .alias("lost_obligated"))
            .withColumn("retention_rate", F.col("retained") / F.col("recompeted")))


def vendor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each incumbent vendor kept its work when its contracts were re-competed."""
    awards = stored_awards(spark, data_dir, TEXT_FIELDS)
    return retention_by_vendor(follow_on(awards), awards)
