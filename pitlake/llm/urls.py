"""URL filtering by longest matching rule, falling back to boosted trees on lexical and suffix features.

Everything here, including training, uses only DataFrame and SQL functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    regexp_extract,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from pitlake.llm.boosting import BoostingParams, Forest, train_forest
from pitlake.llm.training import bounded_sample
from pitlake.storage.scratch import materialize, materialized

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_ROWS = 100_000
# Words that mark a host as gambling, pharmacy spam, adult content or advertising.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pharmacy",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

# Features derived from the url, host, path and query columns.
_LEXICAL_FEATURES = {
    "length": "length(url)",
    "host_length": "length(host)",
    "host_depth": "regexp_count(host, '[.]')",
    "host_hyphens": "regexp_count(host, '-')",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "path_depth": "regexp_count(path, '/[^/]')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "parameters": "regexp_count(query, '[^&]+')",
    "entropy": """aggregate(
        transform(array_distinct(regexp_extract_all(url, '(?s).', 0)), c -> 1 - length(replace(url, c)) / length(url)),
        0D, (bits, share) -> bits - share * log2(share))""",
}
FEATURES = (*_LEXICAL_FEATURES, "suffix_urls", "suffix_block_rate")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and a materialized table of statistics per suffix (top-level domain) of the labelled hosts."""

    forest: Forest
    suffixes: DataFrame


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty without ``://``."""
    return translate(
        _extract(url, "://([^/?#]*)"), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract(url, "://[^/?#]*([^?#]*)")


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Block rules win ties."""
    candidates = [lit(None).cast("struct<name: string, verdict: string>")]
    for rule in sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    ):
        is_match = (
            (host == rule.host.lower()) | host.endswith(f".{rule.host.lower()}")
        ) & path.startswith(rule.path)
        result = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        candidates.append(when(is_match, result))
    return coalesce(*candidates)


def generate_weak_labels(
    pages: DataFrame,
    rules: Sequence[Rule],
    spam_words: Sequence[str] = SPAM_WORDS,
    url: str = "url",
) -> DataFrame:
    """Generate rows of ``url`` and ``blocked`` for a crawl without manual labels.

    A URL is labelled blocked if its longest matching rule blocks it or its host has one of ``spam_words``. All others
    are presumed harmless.
    """
    parsed = _parse_urls(pages, url)
    has_spam_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(spam_words)).cast("array<string>")
    )
    blocked_by_rule = match_rule(col("host"), col("path"), rules)["verdict"] == BLOCK
    return parsed.select(
        "url", coalesce(has_spam_word | blocked_by_rule, lit(False)).alias("blocked")
    )


def train_url_model(
    labelled: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = BoostingParams(),
    url: str = "url",
    label: str = "blocked",
) -> UrlModel:
    """Compute suffix statistics over all distinct labelled URLs, and fit trees on at most ``max_training_rows``.

    Rows with a null URL or label are ignored.
    """
    df = labelled.select(
        col(url).alias("url"), col(label).cast("boolean").alias("blocked")
    )
    deduplicated = df.dropna().distinct()
    with materialized(_parse_urls(deduplicated, "url", col("blocked"))) as examples:
        block_rate = (count_if("blocked") + 1) / (count("*") + 2)
        suffix_stats = materialize(
            examples.groupBy("suffix").agg(
                count("*").alias("suffix_urls"), block_rate.alias("suffix_block_rate")
            )
        )
        sample = examples.filter(bounded_sample(examples, "url", max_training_rows))
        return UrlModel(
            train_forest(
                _with_features(sample, suffix_stats), FEATURES, "blocked", boosting
            ),
            suffix_stats,
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel,
    max_score: float = 0.5,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` or null, the model's ``block_score`` and the ``verdict``.

    If no rule matches, a URL is blocked when its score exceeds ``max_score``. A URL that is null or has no ``://`` has
    an empty host and path, and is scored like any other. Rows are classified independently, including duplicates.
    """
    df = _with_features(
        _parse_urls(pages, url, struct("*").alias("row")), model.suffixes
    )
    df = df.select(
        "row",
        "host",
        "path",
        match_rule(col("host"), col("path"), rules).alias("rule"),
        model.forest.probability().alias("block_score"),
    )
    model_verdict = when(col("block_score") > max_score, BLOCK).otherwise(ALLOW)
    new_columns = {name: col(name) for name in ("host", "path")} | {
        "rule": col("rule.name"),
        "verdict": coalesce("rule.verdict", model_verdict),
        "block_score": col("block_score"),
    }
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def _extract(url: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(url, pattern, 1), lit(""))


def _parse_urls(df: DataFrame, url: str, *passthrough_columns: Column) -> DataFrame:
    url_value = coalesce(col(url).cast("string"), lit(""))
    parts = {
        "url": url_value,
        "host": extract_host(url_value),
        "path": extract_path(url_value),
    }
    parts["query"] = _extract(url_value, "^[^?#]*[?]([^#]*)")
    parsed = df.select(
        *passthrough_columns, *(value.alias(name) for name, value in parts.items())
    )
    return parsed.withColumn(
        "suffix", substring_index(substring_index("host", ".", -1), ":", 1)
    )


def _with_features(parsed: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    """Add model features. Spark broadcasts the materialized suffix statistics if small, or else splits skewed keys."""
    joined = parsed.join(suffix_stats, "suffix", "left").fillna(
        {"suffix_urls": 0, "suffix_block_rate": 0.5}
    )
    return joined.withColumns(
        {name: expr(sql) for name, sql in _LEXICAL_FEATURES.items()}
    )
