"""URL filter: host and path rules, and boosted trees where no rule speaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaspend.llm.common import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

FEATURES = ("url_chars", "host_chars", "path_chars", "host_depth", "path_depth", "digit_ratio",
            "symbol_ratio", "entropy", "parameters", "fragment", "suffix_chars", "suffix_rarity")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, _PARTS, 1), UPPER, LOWER), F.regexp_extract(url, _PARTS, 2)


def _fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    of_host = (F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))
    return of_host & F.startswith("path", F.lit(slash + path))


def matched_rule(rules: Sequence[str]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, or NULL."""
    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(F.lit(None).cast("string"), *(F.when(_fits(rule), F.lit(rule)) for rule in ordered))


def _entropy(text: Column) -> Column:
    """Shannon entropy of the text's characters in bits."""
    def add(total: Column, char: Column) -> Column:
        share = 1 - F.length(F.replace(text, char, F.lit(""))) / F.length(text)
        return total - share * F.log2(share)

    return F.aggregate(F.array_remove(F.array_distinct(F.split(text, "")), ""), F.lit(0.0), add)


def _left_without(url: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(url, pattern, ""))


def _lexical(urls: DataFrame) -> DataFrame:
    """Add the lexical features that need no statistics."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    return urls.withColumns({
        "suffix": _suffix(),
        "url_chars": F.length(url), "host_chars": F.length("host"), "path_chars": F.length("path"),
        "host_depth": F.size(F.split("host", r"\.")), "path_depth": F.size(F.split("path", "/")),
        "digit_ratio": 1 - _left_without(url, "[0-9]") / size,
        "symbol_ratio": _left_without(url, "[A-Za-z0-9]") / size,
        "entropy": _entropy(F.translate(url, UPPER, LOWER)),
        "parameters": F.length(url) - F.length(F.translate(url, "=", "")),
        "fragment": F.contains(url, F.lit("#")).cast("int"),
    }).withColumn("suffix_chars", F.length("suffix"))


def _suffix() -> Column:
    """The last three labels of the host, which name a site more often than a registry."""
    return F.substring_index("host", ".", -3)


def _suffix_rarity(urls: DataFrame, total: int) -> DataFrame:
    """How rare every suffix is among all URLs, in halvings.

    Rates of blocked URLs, or exact frequencies, would tell the suffixes apart,
    and a rule for one path would decide for every URL beside it.
    """
    return urls.groupBy(_suffix().alias("suffix")).count().select(
        "suffix", F.floor(F.log2(F.lit(total) / F.col("count"))).alias("suffix_rarity"))


def _with_features(urls: DataFrame, rarity: DataFrame) -> DataFrame:
    joined = _lexical(urls).join(rarity, "suffix")
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(joined)


def judge_urls(pages: DataFrame, block: Sequence[str], allow: Sequence[str], id_col: str = "page_id",
               url_col: str = "url", max_labelled: int = 20000,
               trees: int = 8, depth: int = 4, seed: int = 7) -> DataFrame:
    """Judge every URL: the longest rule that fits it, else boosted trees.

    A rule is ``host/path``: it fits the host and its subdomains where the
    URL's path starts with the rule's.  URLs that a rule decides are the
    labelled examples; gradient-boosted trees learn from at most
    ``max_labelled`` different ones and judge the URLs that no rule fits, by length,
    depth, digit ratio, entropy, parameters, and how common the host's suffix is
    among all URLs.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (NULL if none fits),
    ``verdict`` (``allow`` or ``block``) and ``block_score`` (the trees'
    probability, NULL where a rule decides).  A URL that is NULL or has no
    ``://`` has an empty host and path.  Without examples of both verdicts,
    URLs that no rule fits take the verdict of the examples there are, or
    ``allow``.  Repeated rows are judged alike.
    """
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", matched_rule([*block, *allow]))
    blocked = F.col("rule").isin(list(block)).cast("double")
    examples = urls.filter("rule IS NOT NULL").withColumn("label", blocked)

    counts = {row["label"]: row["count"] for row in urls.groupBy(blocked.alias("label")).count().collect()}
    total, labels = sum(counts.values()), counts.keys() - {None}
    ruled = urls.filter("rule IS NOT NULL").withColumn("block_score", F.lit(None).cast("double"))
    unruled = urls.filter("rule IS NULL")
    if len(labels) < 2:
        scored = unruled.withColumn("block_score", F.lit(max(labels, default=0.0)))
    else:
        rarity = stored(_suffix_rarity(urls, total), "suffix-rarity")
        different = examples.select("url", "host", "path", "label").distinct()
        sample = different.orderBy(F.xxhash64("url", F.lit(seed)), "url").limit(max_labelled)
        model = _trained(_with_features(sample, rarity), trees, depth, seed)
        scored = (
            model.transform(_with_features(unruled, rarity))
            .withColumn("block_score", vector_to_array("probability")[1])
            .select(*ruled.columns)
        )
    verdict = F.when(F.col("rule").isNull(), F.col("block_score") >= 0.5).otherwise(
        F.coalesce(blocked == 1, F.lit(False)))
    return ruled.unionByName(scored).select(
        "page_id", "host", "path", "rule", F.when(verdict, "block").otherwise("allow").alias("verdict"),
        "block_score")


def _trained(sample: DataFrame, trees: int, depth: int, seed: int) -> GBTClassificationModel:
    """Boosted trees over a sample small enough for few partitions."""
    sample = sample.select("features", "label").coalesce(2).persist()
    try:
        return GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed).fit(sample)
    finally:
        sample.unpersist()
