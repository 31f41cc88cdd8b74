"""Rule-based quality filtering for documents and their source hosts.

If most of a host's documents fail the rules, the entire host is rejected, since the rest are likely
to be low-quality content that the rules miss. Failure rates are shrunk towards a beta prior fitted
to all hosts (empirical Bayes), so a small host is not rejected for a few bad documents.

Only built-in Spark functions are used. Texts are scanned once and never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.llm.expressions import bind_once, split_words
from yardbook.operators.joins import join_on
from yardbook.storage import materialize

_NGRAM_LENGTH = 5
_PRIOR_DOCUMENTS = (2.0, 1_000.0)


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the document quality rules and the smoothed host failure rate."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 25
    max_dup_line_percent: int = 50
    mean_word_length: tuple[int, int] = (2, 20)
    max_host_failure_rate: float = 0.5

    def failures(self) -> Column:
        """Return an array of failed rule names, based on each row's text metrics."""
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        failure_conditions = {
            "short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * F.col("n_symbols") > self.max_symbol_percent * n_words,
            "dup_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_line_percent * F.col("n_lines"),
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }
        return F.array_compact(
            F.array(
                *(
                    F.when(condition, name)
                    for name, condition in failure_conditions.items()
                )
            )
        )


def _map_adjacent_pairs(
    values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    tail = F.slice(values, 2, F.size(values))
    return F.transform(tail, lambda next_value, i: func(values[i], next_value))


def _count_covered_words(ngram_hashes: Column) -> Column:
    """Count the words covered by duplicate n-grams. Assumes at least one duplicate exists."""
    indexed_ngrams = F.transform(
        ngram_hashes,
        lambda ngram_hash, i: F.struct(ngram_hash.alias("hash"), i.alias("at")),
    )

    def get_duplicate_positions(left: Column, right: Column) -> Column:
        return F.when(left["hash"] == right["hash"], F.array(left["at"], right["at"]))

    def sum_coverage(starts: Column) -> Column:
        increments = _map_adjacent_pairs(
            starts, lambda left, right: F.least(right - left, F.lit(_NGRAM_LENGTH))
        )
        return F.aggregate(increments, F.lit(_NGRAM_LENGTH), lambda acc, x: acc + x)

    position_pairs = bind_once(
        F.sort_array(indexed_ngrams),
        lambda sorted_ngrams: _map_adjacent_pairs(
            sorted_ngrams, get_duplicate_positions
        ),
    )
    return bind_once(
        F.sort_array(F.flatten(F.array_compact(position_pairs))), sum_coverage
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in duplicate n-grams by 64-bit hash, sorting only when duplicates exist."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - _NGRAM_LENGTH),
        lambda start: F.xxhash64(
            *(words[start + offset] for offset in range(_NGRAM_LENGTH))
        ),
    )

    def count_if_duplicated(ngram_hashes: Column) -> Column:
        return F.when(
            F.size(F.array_distinct(ngram_hashes)) < F.size(ngram_hashes),
            _count_covered_words(ngram_hashes),
        )

    return F.coalesce(
        F.when(F.size(words) > _NGRAM_LENGTH, bind_once(hashes, count_if_duplicated)),
        F.lit(0),
    )


def text_measures(text: Column) -> Column:
    """Return a struct of quality metrics for the full text, all 0 if it is null or blank.

    - ``n_words``: number of words.
    - ``word_chars``: total code points in those words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_lines``: non-blank lines.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once.
    """
    text = F.coalesce(text, F.lit(""))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind_once(
        split_words(text),
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_metrics(words, lines)
        ),
    )


def extract_host(url: Column) -> Column:
    """Extract a URL's lowercase host without ``www.``. Non-URL values are treated as host names."""
    host = F.coalesce(F.try_parse_url(url, F.lit("HOST")), url)
    return F.regexp_replace(F.lower(host), r"^www\.", "")


def fit_beta_prior(host_stats_df: DataFrame) -> tuple[float, float]:
    """Estimate (alpha, beta) from ``host_failures`` and ``host_documents`` by method of moments.

    Sampling variance is subtracted from the observed variance of the rates first. Hosts are weighted
    equally regardless of size. The prior's effective sample size is clamped to 2-1,000 documents.
    """
    failure_rate = F.col("host_failures") / F.col("host_documents")
    moments_df = host_stats_df.agg(
        F.avg(failure_rate), F.var_pop(failure_rate), F.avg(1 / F.col("host_documents"))
    )
    mean, variance, sampling_noise = (moment or 0.0 for moment in moments_df.first())
    min_strength, max_strength = _PRIOR_DOCUMENTS
    prior_strength = min_strength
    if 0 < mean < 1 and sampling_noise < 1:
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        prior_strength = max(
            min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1
        )
    return mean * prior_strength, (1 - mean) * prior_strength


def evaluate_hosts(
    rule_results_df: DataFrame, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into a smoothed failure rate and ``host_kept`` flag."""
    failure_count = F.count_if(F.size("failed_rules") > 0).alias("host_failures")
    host_stats_df = materialize(
        rule_results_df.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("host_documents"), failure_count)
    )
    alpha, beta = fit_beta_prior(host_stats_df)
    smoothed_rate = F.round(
        (F.col("host_failures") + alpha) / (F.col("host_documents") + alpha + beta), 9
    )
    return host_stats_df.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_kept": smoothed_rate <= thresholds.max_host_failure_rate,
        }
    )


def apply_rules(
    documents_df: DataFrame,
    host_col: str = "source",
    thresholds: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id``, text metrics, ``failed_rules``, host results and ``kept`` flag.

    ``host_col`` names a column of URLs or host names. A document is kept if it passes every rule and
    its host is kept. Documents without a host are evaluated on the rules alone. Null or empty
    ``text`` fails the ``short`` rule, and values exactly at a threshold pass. Duplicate rows and rows
    with a null ``doc_id`` are each counted and returned. Other columns are ignored, and empty input
    produces no rows.
    """
    metrics_df = documents_df.select(
        "doc_id",
        extract_host(F.col(host_col)).alias("host"),
        F.inline(F.array(text_measures(F.col("text")))),
    )
    rule_results_df = materialize(
        metrics_df.withColumn("failed_rules", thresholds.failures())
    )
    host_results_df = evaluate_hosts(rule_results_df, thresholds).select(
        "host", "host_failure_rate", "host_kept"
    )
    passes_filters = (F.size("failed_rules") == 0) & F.coalesce(
        "host_kept", F.lit(True)
    )
    return join_on(rule_results_df, host_results_df, ["host"], "left").withColumn(
        "kept", passes_filters
    )
