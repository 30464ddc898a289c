"""URL filtering with allow/block rules and a classifier trained on the rule-labeled URLs.

One character-level language model is trained on allowed URLs and another on blocked URLs. Both
are variable-order Markov models with Witten-Bell smoothing. Unmatched URLs are scored by their mean
log-likelihood ratio per character, which is converted to a probability by Platt scaling on
held-out URLs. URLs are processed only by Spark's built-in operators.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.logistic import fit_logistic
from matchlytics.operators.skew import broadcast_if_small, lookup
from matchlytics.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_VERDICTS = (ALLOW, BLOCK)
_START, _END = "\x02", "\x03"
_UNSEEN_CHARACTER_PROBABILITY = 1 / 256
_HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in _VERDICTS:
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The rule identifier used in the output."""
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    order: int = 5,
    min_context_count: int = 2,
    threshold: float = 0.5,
) -> DataFrame:
    """Run ``apply_rules`` and predict a ``verdict`` for URLs that match no rule.

    The models predict each character from up to ``order - 1`` preceding ones, using contexts seen
    at least ``min_context_count`` times. Adds ``log_ratio`` and ``block_probability`` to every row
    and blocks unmatched URLs whose probability exceeds ``threshold``. The probability assumes equal
    class priors, and is 0.5 unless the holdout set contains both verdicts.

    Returns one row per input row, but URLs are deduplicated for training. A null URL is treated
    as an empty string. Only ``page_id`` and ``url`` are read.
    """
    labeled_df = apply_rules(pages, rules)
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(_HOLDOUT_MODULUS)) == 0
    distinct_df = labeled_df.select(
        "url", "verdict", is_holdout.alias("held_out")
    ).distinct()
    urls_df = materialize(
        distinct_df.withColumn("url_no", F.monotonically_increasing_id())
    )

    ngrams_df = urls_df.select(
        "url_no",
        "verdict",
        "held_out",
        F.explode(_extract_url_ngrams(order)).alias("gram"),
    )
    ratios_df = materialize(
        _compute_ngram_log_ratios(ngrams_df, order, min_context_count)
    )
    grouped_by_url = lookup(ngrams_df, broadcast_if_small(ratios_df), ["gram"]).groupBy(
        "url_no"
    )
    scores_df = materialize(
        urls_df.join(
            grouped_by_url.agg(F.avg("log_ratio").alias("log_ratio")), "url_no"
        )
    )

    slope, intercept = _calibrate(scores_df.filter("held_out AND verdict IS NOT NULL"))
    probability = 1 / (1 + F.exp(-(slope * F.col("log_ratio") + intercept)))
    prediction = F.when(probability > threshold, BLOCK).otherwise(ALLOW)
    return lookup(
        labeled_df, scores_df.select("url", "log_ratio"), ["url"]
    ).withColumns(
        {"verdict": F.coalesce("verdict", prediction), "block_probability": probability}
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, and any matching ``rule`` and ``verdict``.

    The host follows the first ``://``, with A-Z lowercased. The path extends from the host to the
    query or fragment. Both are empty if the URL has no ``://``. The longest matching rule takes
    precedence, with ties going to the first one listed.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed_df = pages.select(
        "page_id",
        url.alias("url"),
        F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    )
    decision = F.when(F.lit(False), F.lit(None).cast("array<string>"))
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        matches_host = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        matches_rule = matches_host & F.col("path").startswith(rule.path)
        decision = decision.when(matches_rule, F.lit([rule.name, rule.verdict]))
    return parsed_df.withColumns({"rule": decision[0], "verdict": decision[1]})


def _extract_url_ngrams(order: int) -> Column:
    """Extract character n-grams from the lowercased URL, padded with start and end markers."""
    padded = F.concat(F.lit(_START * (order - 1)), F.lower("url"), F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order}}}))."), 1)


def _compute_ngram_log_ratios(
    ngrams_df: DataFrame, order: int, min_context_count: int
) -> DataFrame:
    """Compute the block/allow log-likelihood ratio of each distinct n-gram's last character.

    Lower-order counts are aggregated from the highest-order ones, so URLs are exploded only once.
    """
    train_filters = {v: (F.col("verdict") == v) & ~F.col("held_out") for v in _VERDICTS}
    ngram_counts_df = ngrams_df.groupBy("gram").agg(
        *(F.count_if(train_filters[v]).alias(v) for v in _VERDICTS)
    )
    suffixes = F.array(
        *(F.right("gram", F.lit(length)) for length in range(1, order + 1))
    )
    suffixes = materialize(ngram_counts_df).withColumn("tail", F.explode(suffixes))

    suffix_counts_df = suffixes.groupBy("tail").agg(
        *(F.sum(v).alias(v) for v in _VERDICTS)
    )
    suffix_counts_df = suffix_counts_df.withColumn(
        "context", F.left("tail", F.length("tail") - 1)
    )
    contexts_df = suffix_counts_df.groupBy("context").agg(
        *(F.sum(v).alias(f"{v}_total") for v in _VERDICTS),
        *(F.count_if(F.col(v) > 0).alias(f"{v}_kinds") for v in _VERDICTS),
    )

    def build_smoothing_terms(verdict: str) -> Column:
        """Return the character's discounted probability and the context's backoff weight."""
        total = F.col(f"{verdict}_total")
        num_distinct = F.col(f"{verdict}_kinds")
        terms = F.array(
            F.col(verdict) / (total + num_distinct),
            num_distinct / (total + num_distinct),
        )
        meets_min_count = total >= max(1, min_context_count)
        return (
            F.when(meets_min_count, terms).otherwise(F.lit([0.0, 1.0])).alias(verdict)
        )

    def interpolate_probability(verdict: str) -> Column:
        return F.aggregate(
            F.col("steps")[verdict],
            F.lit(_UNSEEN_CHARACTER_PROBABILITY),
            lambda acc, terms: terms[0] + terms[1] * acc,
        )

    step = F.struct(F.length("tail"), *map(build_smoothing_terms, _VERDICTS)).alias(
        "step"
    )
    steps_df = lookup(suffix_counts_df, contexts_df, ["context"]).select("tail", step)
    return (
        lookup(suffixes.select("gram", "tail"), steps_df, ["tail"])
        .groupBy("gram")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select(
            "gram",
            F.log(
                interpolate_probability(BLOCK) / interpolate_probability(ALLOW)
            ).alias("log_ratio"),
        )
    )


def _calibrate(holdout_df: DataFrame) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map a log ratio to the log-odds of blocking.

    Log ratios lie within a few hundred of 0, so their histogram is safe to collect at any scale.
    """
    bins = (
        holdout_df.groupBy(F.round("log_ratio", 3), F.col("verdict") == BLOCK)
        .count()
        .collect()
    )
    ratios, is_blocked, counts = np.array(bins, float).reshape(-1, 3).T
    if len(set(is_blocked)) < 2:
        return 0.0, 0.0
    class_counts = np.where(is_blocked, counts @ is_blocked, counts @ (1 - is_blocked))
    targets = np.where(is_blocked, class_counts + 1, 1) / (class_counts + 2)
    features = np.column_stack([ratios, np.ones(len(ratios))])
    balanced_weights = counts * counts.sum() / (2 * class_counts)
    return tuple(fit_logistic(features, targets, balanced_weights, ridge=1e-3).tolist())
