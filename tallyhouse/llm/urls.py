"""URL filtering with explicit allow/block rules, falling back to a model trained on labelled URLs."""

import string
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import unpack_row_struct
from tallyhouse.session import materialize

NGRAM_SIZES = (3, 4, 5)
NUM_HASH_FEATURES = 2**16
_MAX_ITERATIONS = 200
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {self.verdict}.")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression on hashed character n-grams, or a constant ``blocked_share`` if all labels were the same."""

    regression: LogisticRegressionModel | None
    blocked_share: float

    def score(self, parsed_urls: DataFrame) -> DataFrame:
        """Add a ``block_probability`` column predicted from ``host`` and ``path``."""
        if self.regression is None:
            return parsed_urls.withColumn(
                "block_probability", F.lit(self.blocked_share)
            )
        predictions = self.regression.transform(_with_features(parsed_urls))
        return predictions.select(
            *parsed_urls.columns,
            vector_to_array("probability")[1].alias("block_probability"),
        )


def train_url_model(
    labelled_urls: DataFrame, max_per_class: int = 5_000, reg_param: float = 0.01
) -> UrlModel:
    """Train on (``url``, boolean ``blocked``) rows with balanced class weights and L2 regularisation ``reg_param``.

    Samples the ``max_per_class`` distinct URLs with the lowest hashes from each class. Rows with a null are dropped.
    If there are no labels, the model allows every URL.
    """
    deduped = (
        labelled_urls.select("url", "blocked")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("url"), "url")
    )
    sample = (
        deduped.filter("blocked")
        .limit(max_per_class)
        .union(deduped.filter("NOT blocked").limit(max_per_class))
    )
    sample = materialize(
        sample.select(
            *split_url(F.col("url")), F.col("blocked").cast("double").alias("label")
        )
    )
    total_count, blocked_count = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    blocked_share = blocked_count / max(total_count, 1)
    if blocked_count in (0, total_count):
        return UrlModel(None, blocked_share)

    class_weight = F.when(F.col("label") == 1, 1 - blocked_share).otherwise(
        blocked_share
    )
    estimator = LogisticRegression(
        regParam=reg_param,
        standardization=False,
        weightCol="weight",
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    regression = estimator.fit(
        _with_features(sample).withColumn("weight", class_weight)
    )
    if regression.summary.totalIterations >= _MAX_ITERATIONS:
        warnings.warn(
            f"The URL model had not settled after {_MAX_ITERATIONS} iterations.",
            stacklevel=2,
        )
    return UrlModel(regression, blocked_share)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's URL, adding ``host``, ``path``, the matching ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule takes precedence, with ties broken by rule order. If none matches, the model blocks URLs
    that score above ``threshold``. This includes null or malformed URLs, whose host and path are empty. Duplicate rows
    are each classified, and existing columns with the same names as the output columns are overwritten.
    """
    parsed_urls = pages.select(F.struct("*").alias("row"), *split_url(F.col("url")))
    null_rule = F.lit(None).cast("string")
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_conditions = [
        (rule.fits(F.col("host"), F.col("path")), rule) for rule in sorted_rules
    ]
    output_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.coalesce(
            *[F.when(matches, rule.name) for matches, rule in rule_conditions],
            null_rule,
        ),
        "verdict": F.coalesce(
            *[F.when(matches, rule.verdict) for matches, rule in rule_conditions],
            model_verdict,
        ),
        "block_probability": F.col("block_probability"),
    }
    return unpack_row_struct(model.score(parsed_urls), output_columns)


def split_url(url: Column) -> list[Column]:
    """Extract the ``host`` after the first ``://`` (ASCII-lowercased) and the ``path`` without query or fragment."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return [
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _with_features(parsed_urls: DataFrame) -> DataFrame:
    def extract_ngrams(column: str, size: int) -> Column:
        ngrams = F.regexp_extract_all(
            F.concat(F.lit("^"), column, F.lit("$")), F.lit(f"(?s)(?=(.{{{size}}})).")
        )
        return F.transform(ngrams, lambda ngram: F.concat(F.lit(f"{column}:"), ngram))

    terms = F.concat(
        *[
            extract_ngrams(column, size)
            for column in ("host", "path")
            for size in NGRAM_SIZES
        ]
    )
    hasher = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hasher.transform(parsed_urls.withColumn("terms", terms))
