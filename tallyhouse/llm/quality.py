"""Filter out documents whose text statistics are outliers for their language and source. Uses no Python UDFs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    document_key,
    has_words,
    evaluate_once,
    unpack_row_struct,
)
from tallyhouse.llm.robust_covariance import (
    McdSettings,
    chi_squared_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
    join_group_models,
)
from tallyhouse.llm.work import stored
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.session import materialize

# Feature expressions, transformed to be roughly symmetric, mapped to a minimum standard deviation typical of clean prose.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.025,
    "sqrt(n_non_letters / word_chars)": 0.06,
    "sqrt(n_capitals / word_chars)": 0.06,
    "n_dup_lines / n_lines": 0.08,
    "n_echoes / n_words": 0.03,
}
_GLOBAL_GROUP_ID = 0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the two base rules and for outlier detection on the documents that pass them.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of its
    words are in repeated n-grams of length ``repeat_words``. It is an outlier if the p-value of its distance under a
    normal distribution is below ``significance``. Short texts have noisier statistics, so the covariance is scaled up,
    doubling at ``noisy_words`` words. A (language, source) group with fewer than ``min_group`` documents falls back to
    the corpus-wide model.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    repeat_words: int = 5
    significance: float = 1e-6
    noisy_words: int = 50
    min_group: int = 25


def evaluate_document_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's doc_id, ``compute_text_statistics`` counts, ``base_failed``, ``kept`` and robust ``distance``.

    Null or empty text has no words and fails the base rules, so its distance is null. A null ``lang`` or ``source`` is
    treated as a regular value. Ids do not affect the result, duplicate rows all count and extra columns are ignored.
    """
    return _apply_quality_rules(docs, rules).drop(*DOCUMENT_KEY, "origin")


def filter_documents_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that ``evaluate_document_quality`` marks as ``kept``, unchanged."""
    join_keys = [*DOCUMENT_KEY, "origin"]
    rejected = _apply_quality_rules(docs, rules).filter("NOT kept").select(*join_keys)
    keyed_docs = docs.select(*document_key(), _origin_key(), F.struct("*").alias("row"))
    return unpack_row_struct(
        keyed_docs.join(broadcast_if_small(rejected), join_keys, "left_anti"), {}
    )


def compute_text_statistics(text: Column, repeat_words: int = 5) -> Column:
    """Return a struct of counts over the whole text. All counts are 0 for null text.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` the lines with a
    word, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any
    repeated n-gram of length ``repeat_words``, and ``n_echoes`` the words that equal the preceding word.
    """
    text = F.coalesce(text, F.lit(""))
    text_parts = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), has_words).alias("lines"),
        # Stripping lowercase letters and whitespace leaves a short string, so the rarer characters are cheap to count.
        F.regexp_replace(text, r"[a-z\s\p{Ll}]+", "").alias("rest"),
    )

    def build_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        remaining_chars = parts["rest"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.length(
                F.regexp_replace(remaining_chars, "[^#*$%&|<>]+", "")
            ),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, repeat_words),
            "n_lines": F.size(lines),
            "n_echoes": F.size(
                F.filter(words, lambda word, index: word == F.get(words, index - 1))
            ),
            "n_capitals": F.length(F.regexp_replace(remaining_chars, r"\P{Lu}+", "")),
            "n_non_letters": F.length(
                F.regexp_replace(remaining_chars, r"[\p{L}\p{M}]+", "")
            ),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    return evaluate_once(text_parts, build_counts)


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = F.get(sorted_ngrams, index - 1)
            next_entry = F.get(sorted_ngrams, index + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(ngram_size)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
        )
        # Skip the sort in the common case where no n-gram is repeated.
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates,
            evaluate_once(
                evaluate_once(F.sort_array(indexed), find_duplicate_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    # Avoid ``slice``: inside a lambda it copies the whole array on every call.
    starts = F.sequence(F.lit(0), F.size(words) - ngram_size)
    all_ngrams = F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *[words[start + offset] for offset in range(ngram_size)]
        ),
    )
    return F.when(
        F.size(words) > ngram_size, evaluate_once(all_ngrams, count_from_ngrams)
    ).otherwise(0)


def _origin_key() -> Column:
    return F.xxhash64(F.to_json(F.struct("lang", "source"))).alias("origin")


@stored
def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    statistics = F.inline(
        F.array(compute_text_statistics(F.col("text"), rules.repeat_words))
    )
    doc_stats = materialize(
        docs.select("doc_id", *document_key(), _origin_key(), statistics)
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    doc_features = doc_stats.withColumns(
        {
            "base_failed": base_failed,
            "x": F.when(~base_failed, F.array(*map(F.expr, FEATURES))),
        }
    )

    groups = F.explode(F.array("origin", F.lit(_GLOBAL_GROUP_ID))).alias("group")
    models = fit_mcd(
        doc_features.filter(~base_failed).select(groups, "x"),
        McdSettings(list(FEATURES.values())),
    )
    group_models = models.filter(F.col("size") >= rules.min_group)
    with_models = join_group_models(
        doc_features.withColumn("group", F.col("origin")), group_models, "left"
    )
    if fallback := models.filter(F.col("group") == _GLOBAL_GROUP_ID).first():
        with_models = with_models.withColumns(
            {
                name: F.coalesce(name, F.lit(fallback[name]))
                for name in ("centre", "factor")
            }
        )

    distance = F.sqrt(
        squared_mahalanobis_distance(len(FEATURES))
        * n_words
        / (n_words + rules.noisy_words)
    )
    threshold = chi_squared_quantile(1 - rules.significance, len(FEATURES)) ** 0.5
    is_kept = ~F.col("base_failed") & (F.col("distance") <= threshold)
    scored = with_models.withColumn("distance", F.when(~base_failed, distance))
    return scored.select(
        *doc_stats.columns, "base_failed", is_kept.alias("kept"), "distance"
    )
