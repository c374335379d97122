"""URL filter: a blocked Bloom filter in front of an exact hash join with the listing.

A listing holds rules: a host, a path prefix and a verdict. A rule fits its host and
every subdomain when the URL's path starts with the rule's path; the longest fitting
rule wins, and between equally long ones the more specific host. A URL that no rule
fits gets the default verdict.

Defined results for odd input: a null URL, or one without ``://``, has an empty host and
path and fits no rule; repeated rows each get their own row; two rules with the same host
and path but different verdicts count as a block; an empty listing leaves every URL to the
default. Columns of the input other than the id and the URL are not carried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Blocks of 256 bits: at most 16 MB of filter, whatever the length of the listing. A longer
# listing only lets more URLs through to the exact join.
MAX_BLOCKS = 1 << 19
KEYS_PER_BLOCK = 16
WORDS = 8

# (host, path prefix, verdict) of the production listing.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def split_url(url):
    """Host (A-Z lower-cased) and path columns of a URL column; empty where there is none."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(after, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def _bit(key, j: int):
    """Word ``j`` of a key's 256-bit mask: one bit, taken from the key's second hash."""
    return F.expr(f"shiftleft(1, cast(shiftrightunsigned(xxhash64({key}, 1), {5 * j}) & 31 as int))")


def bloom_blocks(rules: DataFrame) -> tuple[DataFrame, int]:
    """Blocks of the filter over ``rules.rule``, one row per block in use, and their number."""
    n = min(MAX_BLOCKS, rules.count() // KEYS_PER_BLOCK + 1)
    block = F.pmod(F.xxhash64("rule"), F.lit(n)).alias("block")
    return rules.groupBy(block).agg(*[F.bit_or(_bit("rule", j)).alias(f"w{j}") for j in range(WORDS)]), n


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """Verdict of every URL: (id, host, path, rule, verdict).

    ``rules`` has the columns host, path and verdict. Each distinct (host, path) offers one
    candidate key per shape of rule, i.e. per pair of label count and path length in the
    listing; URL lengths bound the number of shapes. The Bloom filter, whose size is capped,
    is broadcast and drops nearly all candidates; the rest meet the listing in a hash join.
    """
    rules = (
        rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").dropna()
        .groupBy(F.concat("host", "path").alias("rule"), F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars"))
        .agg(F.max("verdict").alias("rule_verdict"))
    )
    host, path = split_url(F.col(url_col))
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    shapes = [(r.labels, r.chars) for r in rules.select("labels", "chars").distinct().collect()]
    if not shapes:
        return urls.select(id_col, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    blocks, n = bloom_blocks(rules)
    shape = F.array(*[F.struct(F.lit(a).alias("labels"), F.lit(b).alias("chars")) for a, b in shapes])
    candidates = (
        urls.where("host != ''").select("host", "path").distinct()
        .withColumn("shape", F.explode(shape))
        .where("size(split(host, '[.]')) >= shape.labels and length(path) >= shape.chars")
        .select("host", "path", F.col("shape.labels").alias("labels"), F.col("shape.chars").alias("chars"),
                F.expr("concat(substring_index(host, '.', -shape.labels), left(path, shape.chars))").alias("rule"))
        .withColumn("block", F.pmod(F.xxhash64("rule"), F.lit(n)))
    )
    possible = candidates.join(F.broadcast(blocks), "block")
    for j in range(WORDS):
        possible = possible.where(F.col(f"w{j}").bitwiseAND(_bit("rule", j)) != 0)
    best = (
        possible.select("host", "path", "rule", "labels", "chars").join(rules, ["rule", "labels", "chars"])
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("n"), "labels", "rule", "rule_verdict")).alias("best"))
    )
    return urls.join(best, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawled page's verdict under the production listing."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)
