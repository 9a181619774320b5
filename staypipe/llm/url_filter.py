"""URL classification using explicit rules, falling back to logistic regression on hashed character n-grams.

The host runs from after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased. The
path follows it up to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staypipe.llm.rows import pack_row, unpack_row

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (4, 5)


class Rule(NamedTuple):
    """Assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def host_and_path() -> list[Column]:
    """Extract the ``host`` and ``path`` columns from ``url``."""
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return [
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _char_ngrams(col_name: str) -> Column:
    """Return the character n-grams of the host or path column, prefixed with the column name.

    Digits are normalized to ``0`` and punctuation to ``.``, which also pads both ends. A word therefore has the
    same n-grams at any position, and the digits of a page number carry no signal.
    """
    normalized = F.translate(F.lower(col_name), string.digits, "0" * len(string.digits))
    words = F.regexp_replace(
        F.concat(F.lit("."), normalized, F.lit(".")), r"[\p{Punct}\s]+", "."
    )
    ngrams = F.concat(
        *(
            F.regexp_extract_all(words, F.lit(f"(?s)(?=(.{{{n}}}))"))
            for n in _NGRAM_LENGTHS
        )
    )
    return F.transform(ngrams, lambda ngram: F.concat(F.lit(f"{col_name}:"), ngram))


def _with_features(df: DataFrame, num_features: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(
        df.withColumn("grams", F.concat(_char_ngrams("host"), _char_ngrams("path")))
    )


@dataclass(frozen=True)
class UrlModel:
    """Wraps a fitted logistic regression model, or ``None`` if there was no training data."""

    regression: LogisticRegressionModel | None

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the URL should be blocked, to rows with ``host`` and ``path``."""
        if self.regression is None:
            return df.withColumn("score", F.lit(0.0))
        scored_df = self.regression.transform(
            _with_features(df, self.regression.numFeatures)
        )
        return scored_df.select(
            *df.columns, vector_to_array(F.col("probability"))[1].alias("score")
        )


def train_url_model(
    labeled_df: DataFrame, num_features: int = 2**16, reg_param: float = 1e-4
) -> UrlModel:
    """Fit the model to (url, blocked) rows with ``num_features`` n-gram hash buckets and L2 penalty ``reg_param``.

    Unlabeled rows are dropped. If only one class is present, the model predicts it for every URL. If there are
    no labels, it allows every URL.
    """
    train_df = labeled_df.select(
        *host_and_path(), F.col("blocked").cast("double").alias("label")
    ).dropna()
    if train_df.isEmpty():
        return UrlModel(None)
    estimator = LogisticRegression(
        family="binomial", regParam=reg_param, standardization=False, maxIter=60
    )
    return UrlModel(estimator.fit(_with_features(train_df, num_features)))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add host, path, rule, verdict and score to rows with a ``url``, without a shuffle.

    The longest matching rule applies, with ties broken by input order. If no rule matches, ``rule`` is null
    and the URL is blocked if the model's score is at least ``threshold``. An empty host and path are scored like
    any other.
    """
    host, path = F.col("host"), F.col("path")
    rule_decisions = [
        F.when(rule.fits(host, path), F.array(F.lit(rule.name), F.lit(rule.verdict)))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    model_decision = F.array(
        F.lit(None), F.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW)
    )
    scored_df = model.with_score(pages.select(pack_row(), *host_and_path()))
    decision = F.coalesce(*rule_decisions, model_decision)
    return unpack_row(
        scored_df,
        host=host,
        path=path,
        rule=decision[0],
        verdict=decision[1],
        score=F.col("score"),
    )
