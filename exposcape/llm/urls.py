"""Judge URLs by allow and block rules, and by boosted trees where no rule fits.

A rule names a host and the start of a path; the longest fitting rule decides. URLs
with a known verdict train gradient-boosted trees on lexical features (length, depth,
digit share, entropy, parameters, host shape and how often their host suffix is blocked),
and the trees judge the rest. Everything is DataFrame and Spark ML code in the JVM.

Defined cases: a null URL or one without ``://`` has an empty host and path, fits no rule
and is judged by its features; without labelled URLs of both kinds the trees are replaced by
the more frequent verdict (``allow`` if there is none); an empty table gives an empty result;
repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposcape.llm.common import packed, written

ALLOW, BLOCK = "allow", "block"
#: Labelled URLs learned from at most, chosen by a hash of the URL.
SAMPLE = 50_000
#: A suffix's share of blocked URLs is drawn towards the overall share with the weight of this many URLs.
PRIOR = 20

FEATURES = ("url_length", "host_length", "depth", "host_labels", "digit_share", "entropy", "parameters", "hyphens",
            "has_fragment", "suffix_blocked", "has_www", "path_length")
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and the path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    return F.translate(host, CAPITALS, SMALL), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def rule_verdict(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule (``host/path`` to verdict) that fits, and its verdict; null where none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = text.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size
    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                       lambda total, c: total - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that depend on the ``url``, ``host`` and ``path`` columns alone, and the host's ``suffix``."""
    url = F.coalesce("url", F.lit(""))
    count = lambda pattern, text=url: F.regexp_count(text, F.lit(pattern)).cast("double")
    return urls.withColumns({
        "url_length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"), "depth": count("[^/]+", F.col("path")),
        "host_labels": count("[^.]+", F.col("host")), "digit_share": count("[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url), "parameters": count("[?&][^=&#]+="), "hyphens": count("-", F.col("host")),
        "has_fragment": F.contains(url, F.lit("#")).cast("double"), "has_www": F.startswith("host", F.lit("www.")).cast("double"),
        "suffix": F.substring_index("host", ".", -1),
    })


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None) -> DataFrame:
    """Each packed row with ``host``, ``path``, ``rule`` and ``verdict``.

    ``labelled`` has ``url`` and ``verdict``; when omitted, the URLs that a rule decides are the labelled ones.
    """
    host, path = host_and_path(F.col("url"))
    ruled = lambda df: df.withColumns({"host": host, "path": path}).withColumns(
        dict(zip(("rule", "ruled"), rule_verdict(F.col("host"), F.col("path"), rules), strict=True)))
    judged = ruled(packed(pages).withColumn("url", F.col("doc.url").cast("string")))
    known = judged.where("ruled IS NOT NULL").select("url", F.col("ruled").alias("verdict")) if labelled is None else labelled.select("url", "verdict")
    known = known.where(F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)).groupBy("url").agg(F.max("verdict").alias("verdict"))
    known = known.orderBy(F.xxhash64("url"), "url").limit(SAMPLE).withColumns({"host": host, "path": path})
    known = written(lexical_features(known).withColumn("label", (F.col("verdict") == BLOCK).cast("double")), "labelled-urls")
    kinds = {r.label: r.n for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(kinds) < 2:
        usual = F.lit(BLOCK if kinds.get(1.0) else ALLOW)
        return judged.select("doc", "host", "path", "rule", F.coalesce("ruled", usual).alias("verdict"))
    overall = kinds[1.0] / sum(kinds.values())
    suffixes = written(known.groupBy("suffix").agg(((F.sum("label") + PRIOR * overall) / (F.count("*") + PRIOR)).alias("suffix_blocked")), "url-suffixes")

    def vectors(df: DataFrame) -> DataFrame:
        with_suffix = df.join(suffixes, "suffix", "left").fillna(overall, ["suffix_blocked"])
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(with_suffix)

    trees = GBTClassifier(maxIter=15, maxDepth=5, stepSize=0.3, seed=1, maxMemoryInMB=64).fit(vectors(known).select("features", "label").coalesce(2))
    scored = trees.transform(vectors(lexical_features(judged)))
    method = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return scored.select("doc", "host", "path", "rule", F.coalesce("ruled", method).alias("verdict"))
