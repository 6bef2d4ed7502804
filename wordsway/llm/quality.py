"""Document quality filters with cutoffs calibrated on labelled documents.

Each rule has a grid of candidate cutoffs that is fixed before any label is seen, so all labelled
documents serve as the holdout. Within a stratum, a cutoff is certified if an exact binomial test
shows that its false rejection rate is below the rule's share of the allowed rate.

Many tests are run, and two corrections control the family-wise error rate. The significance level
is split across strata and rules (weighted Bonferroni). Within one grid the p-values rise from
lenient to strict, so it is a fixed-sequence test and needs no further adjustment. The guarantee
therefore holds for any choice of certified cutoffs (Angelopoulos et al., "Learn then Test", 2021).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsway.llm.columns import ROW_KEY, row_key, unwrap_rows, text_or_empty, wrap_rows
from wordsway.llm.quality_signals import text_signals
from wordsway.llm.staging import broadcast_if_small, hint_shuffle_hash, stage_table

_MAX_BROADCAST_STRATA = 50_000


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document if ``score``, a SQL expression over the text signals, exceeds the cutoff.

    ``weight`` sets the rule's share of both the false rejection budget and the significance level.
    """

    name: str
    score: str
    cutoffs: tuple[float, ...]
    weight: float = 1.0


DEFAULT_RULES = (
    QualityRule(
        "symbols",
        "try_divide(n_symbols, n_words)",
        (1.0, 0.5, 0.25, 0.1, 0.05),
        weight=6.0,
    ),
    QualityRule(
        "capitals", "try_divide(n_capitals, word_chars)", (0.8, 0.6, 0.4, 0.3, 0.2)
    ),
    QualityRule(
        "long_words", "try_divide(word_chars, n_words)", (30.0, 20.0, 15.0, 12.0, 10.0)
    ),
    QualityRule(
        "short_words", "try_divide(n_words, word_chars)", (0.8, 0.6, 0.5, 0.4, 0.33)
    ),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", (0.8, 0.6, 0.5, 0.4, 0.3)
    ),
)


@dataclass(frozen=True)
class QualityPolicy:
    """The quality rules to apply and the limit on their false rejection rate.

    The base rules, ``min_words`` and ``max_repeat_percent``, always apply. Of the good documents
    that pass them, the other rules together reject at most ``max_false_rejection`` in all strata
    simultaneously, with probability ``confidence``, if the labelled documents are a random sample.
    """

    stratum: str = "lang"
    rules: tuple[QualityRule, ...] = DEFAULT_RULES
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    min_words: int = 10
    max_repeat_percent: int = 20


def binomial_cdf(successes: Column, trials: Column, probability: Column) -> Column:
    """Return the exact binomial CDF at ``successes``, summed in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + F.log(
            (trials - k + 1) / k * probability / (1 - probability)
        )
        log_cdf = F.greatest(acc["total"], log_pmf) + F.log1p(
            F.exp(-F.abs(acc["total"] - log_pmf))
        )
        return F.when(k == 0, acc).otherwise(
            F.struct(log_pmf.alias("term"), log_cdf.alias("total"))
        )

    log_pmf_zero = trials * F.log1p(-probability)
    initial = F.struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total"))
    return F.exp(
        F.aggregate(F.sequence(F.lit(0), successes), initial, add_term)["total"]
    )


def measure(docs: DataFrame, policy: QualityPolicy = QualityPolicy()) -> DataFrame:
    """Return a staged table of each row's ``doc_id``, ``stratum``, signals and ``base_failed``."""
    signals = docs.select(
        "doc_id",
        *row_key(policy.stratum),
        F.col(policy.stratum).alias("stratum"),
        F.inline(F.array(text_signals(text_or_empty()))),
    )
    too_short = F.col("n_words") < policy.min_words
    repetitive = 100 * F.col("n_repeat_words") > policy.max_repeat_percent * F.col(
        "n_words"
    )
    return stage_table(
        signals.withColumn("base_failed", too_short | repetitive), "quality-signals"
    )


def _evaluate_cutoffs(
    signals: DataFrame, labels: DataFrame, rules: tuple[QualityRule, ...]
) -> DataFrame:
    """Count the good and bad labelled documents rejected per stratum, rule and cutoff."""
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good")
    )
    total_weight = sum(rule.weight for rule in rules)
    rule_structs = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(rule.weight / total_weight).alias("share"),
            F.expr(rule.score).cast("double").alias("score"),
            F.lit([float(cutoff) for cutoff in rule.cutoffs]).alias("cutoffs"),
        )
        for rule in rules
    ]
    is_good = F.col("good")
    is_rejected = F.col("score") > F.col("cutoff")
    return (
        signals.filter(~F.col("base_failed"))
        .join(doc_labels, "doc_id")
        .select("stratum", "good", F.inline(F.array(*rule_structs)))
        .withColumn("cutoff", F.explode("cutoffs"))
        .groupBy("stratum", "rule", "share", "cutoff")
        .agg(
            F.count_if(is_good).alias("n_good"),
            F.count_if(is_good & is_rejected).alias("good_rejected"),
            F.count_if(~is_good & is_rejected).alias("bad_rejected"),
        )
    )


def calibrate_cutoffs(
    signals: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Select a ``cutoff`` per ``stratum`` and ``rule``, with its rejection counts and ``p_value``.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Other values are ignored,
    and a document with both labels counts as good. The certified cutoff that maximizes bad minus
    good rejections is selected, with ties going to the most lenient. A rule with no net gain in a
    stratum, or too few labels there to be certified, gets no row.
    """
    cutoff_stats = stage_table(
        _evaluate_cutoffs(signals, labels, policy.rules), "quality-trials"
    )
    num_strata = max(1, cutoff_stats.select("stratum").distinct().count())
    risk_budget = F.col("share") * policy.max_false_rejection
    significance_level = F.col("share") * (1 - policy.confidence) / num_strata
    gain = F.col("bad_rejected") - F.col("good_rejected")
    result_struct = F.struct(
        "cutoff", "n_good", "good_rejected", "bad_rejected", "p_value"
    )
    return (
        cutoff_stats.filter(
            (gain > 0) & (F.col("good_rejected") <= risk_budget * F.col("n_good"))
        )
        .withColumn(
            "p_value",
            binomial_cdf(F.col("good_rejected"), F.col("n_good"), risk_budget),
        )
        .filter(F.col("p_value") <= significance_level)
        .groupBy("stratum", "rule")
        .agg(F.max_by(result_struct, F.struct(gain, "cutoff")).alias("best"))
        .select("stratum", "rule", "best.*")
    )


def apply_cutoffs(
    signals: DataFrame, cutoffs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Add ``failed_rules``, the names of the rules whose cutoff is exceeded, and ``kept``."""
    stratum_cutoffs = cutoffs.groupBy(F.col("stratum").alias("certified")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits")
    )
    stratum_cutoffs = broadcast_if_small(
        stage_table(stratum_cutoffs, "quality-cutoffs"), _MAX_BROADCAST_STRATA
    )
    failures = [
        F.when(
            F.expr(rule.score) > F.try_element_at("limits", F.lit(rule.name)), rule.name
        )
        for rule in policy.rules
    ]
    return (
        signals.join(
            stratum_cutoffs, F.col("stratum").eqNullSafe(F.col("certified")), "left"
        )
        .withColumn("failed_rules", F.array_compact(F.array(*failures)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("certified", "limits")
    )


def _verdicts(docs: DataFrame, labels: DataFrame, policy: QualityPolicy) -> DataFrame:
    signals = measure(docs, policy)
    return apply_cutoffs(signals, calibrate_cutoffs(signals, labels, policy), policy)


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the signals, ``base_failed``, ``failed_rules`` and ``kept`` for each input row.

    Texts of any length are read in full, once, and never shuffled. Null or empty text has no words
    and fails the base rules. Null is treated as its own stratum, and a row with a null id is
    evaluated but has no label. Duplicate rows get the same result, a score equal to its cutoff
    passes, and other columns are ignored. Without labels only the base rules apply. Empty input
    produces an empty result.
    """
    return _verdicts(docs, labels, policy).drop(*ROW_KEY)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, unchanged."""
    rejected_keys = (
        _verdicts(docs, labels, policy).filter(~F.col("kept")).select(ROW_KEY)
    )
    return unwrap_rows(
        wrap_rows(docs, policy.stratum).join(
            hint_shuffle_hash(rejected_keys), ROW_KEY, "left_anti"
        )
    )
