"""Verdicts on page addresses: rules first, then boosted trees on the address' looks.

A rule names a host, with all its subdomains, and the start of a path; the longest rule that
fits decides.  The rules also label addresses, and gradient-boosted trees learn from those
what allowed and blocked addresses look like, to judge the ones that no rule covers.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import table

#: Verdict, host and start of the path.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: Addresses that the trees are fitted on, at most about; drawn by a hash of the address.
FIT_URLS = 20_000
TREES, DEPTH = 20, 4
LEXICAL = ["length", "depth", "digit_share", "entropy", "parameters", "host_labels", "hyphens", "suffix_blocked", "suffix_seen"]


def host_of(url: Column) -> Column:
    """What follows the first '://' up to '/', '?', '#' or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of verdict and rule; NULL if none does."""
    found = F.lit(None)
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule"))).otherwise(found)
    return found


def with_looks(urls: DataFrame) -> DataFrame:
    """Add what the trees see of an address, but for the suffix statistics."""
    url = F.coalesce("url", F.lit(""))
    chars = F.split(url, "")
    length = F.greatest(F.length(url), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length
    entropy = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda s, c: s - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))
    return (
        urls.withColumn("length", F.length(url).cast("double"))
        .withColumn("depth", F.size(F.split("path", "/")).cast("double"))
        .withColumn("digit_share", F.length(F.regexp_replace(url, "[^0-9]", "")) / length)
        .withColumn("entropy", entropy)
        .withColumn("parameters", F.length(F.regexp_replace(url, "[^=]", "")).cast("double"))
        .withColumn("host_labels", F.size(F.split("host", r"\.")).cast("double"))
        .withColumn("hyphens", F.length(F.regexp_replace(F.col("host"), "[^-]", "")).cast("double"))
        .withColumn("suffix", F.substring_index("host", ".", -1))
    )


def with_suffixes(urls: DataFrame, blocked: dict[str, tuple[float, float]]) -> DataFrame:
    """Add how often each host suffix was blocked among the addresses learned from."""
    known = F.create_map(*[F.lit(x) for suffix, (share, _) in blocked.items() for x in (suffix, share)])
    seen = F.create_map(*[F.lit(x) for suffix, (_, n) in blocked.items() for x in (suffix, n)])
    return urls.withColumn("suffix_blocked", F.coalesce(known[F.col("suffix")], F.lit(0.5))).withColumn(
        "suffix_seen", F.coalesce(seen[F.col("suffix")], F.lit(0.0))
    )


def train(labelled: DataFrame, fit_urls: int = FIT_URLS) -> tuple[GBTClassificationModel, dict] | None:
    """Trees and suffix statistics from with_looks rows that have a verdict; None without any."""
    n = labelled.count()
    if not n:
        return None
    drawn = F.pmod(F.xxhash64("url", F.lit("fit")), F.lit(1_000_000)) < int(1_000_000 * min(1.0, fit_urls / n))
    rows = labelled.where(drawn).withColumn("label", (F.col("verdict") == "block").cast("double")).cache()
    try:
        # At most as many suffixes as addresses are fitted on.
        stats = rows.groupBy("suffix").agg(F.avg("label").alias("share"), F.count("*").alias("n")).collect()
        if not stats:
            return None
        blocked = {r["suffix"]: (r["share"], float(r["n"])) for r in stats}
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7)
        return trees.fit(assembled(with_suffixes(rows, blocked))), blocked
    finally:
        rows.unpersist()


def assembled(urls: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=LEXICAL, outputCol="features").transform(urls)


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """The verdict on the url of every page.

    Returns one row for each row of pages: page_id, host, path, rule and verdict ('allow' or
    'block').  A NULL url, or one without '://', has an empty host and path.  If no address fits
    a rule there is nothing to learn from, and the rest is allowed.  Other columns are ignored."""
    urls = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = urls.withColumn("found", rule_of(F.col("host"), F.col("path"), rules)).select(
        "page_id", "url", "host", "path", F.col("found.rule").alias("rule"), F.col("found.verdict").alias("verdict")
    )
    seen = with_looks(ruled)
    model = train(seen.where(F.col("verdict").isNotNull()))
    if model is None:
        other = F.lit("allow")
    else:
        trees, blocked = model
        seen = trees.transform(assembled(with_suffixes(seen, blocked)))
        other = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return seen.select("page_id", "host", "path", "rule", F.coalesce("verdict", other).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge(table(spark, data_dir, "pages"))
