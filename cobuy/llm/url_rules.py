"""Allow and block lists for URLs, matched by hashed host suffixes and path prefixes.

A rule names a host and the beginning of a path. It fits the URLs of that host
and its subdomains whose path begins so. Each URL is expanded into those
suffix-and-prefix expressions that a rule of the list could equal. Expressions
and rules meet in an equi-join on the first 32 bits of their digests; the full
digests then confirm the match, and the longest fitting rule decides.

Which expressions to form follows from the rules' shapes: labels in the host,
slashes in the path, characters after the last slash. Lists of millions of
rules have few shapes, so a URL has few expressions, however long it is.

Defined results: a URL that is null or lacks ``://`` has an empty host and path;
repeated rows are all kept; rules with a null are ignored; of equally long rules
that with the longer host decides, and if a list both allows and blocks the same
host and path, it is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobuy.llm.tables import BROADCAST_ROWS

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORT = 8  # hex digits of a digest that are joined on
SALTS = 16  # parts that a much-used expression is dealt to when the list is too long for a broadcast


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and the path of a URL, without query and fragment."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + F.lit(3))).otherwise("")
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def occurrences(text: Column, letter: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(letter), F.lit("")))


def digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("?"), path), 256)  # neither part can hold a question mark


def hashed_rules(rules: DataFrame) -> DataFrame:
    """Rules (verdict, host, path), one row per short hash with all rules that share it."""
    clean = rules.select("verdict", F.translate("host", UPPER, LOWER).alias("host"), "path").dropna()
    one = clean.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rank = [(F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length")]
    rule = F.struct(*rank, F.concat("host", "path").alias("rule"), "verdict", digest(F.col("host"), F.col("path")).alias("digest"))
    return one.select(rule.alias("r")).groupBy(F.substring("r.digest", 1, SHORT).alias("short")).agg(F.collect_list("r").alias("rules"))


def rule_shapes(rules: DataFrame) -> Column:
    """The distinct (labels, slashes, tail) of the rules: a short list that the lengths of URLs bound, not their number."""
    known = rules.dropna(subset=["verdict", "host", "path"])
    labels = F.when(F.col("host") == "", 0).otherwise(occurrences(F.col("host"), ".") + 1)
    tail = F.length(F.substring_index("path", "/", -1))
    shapes = known.select(labels.alias("labels"), occurrences(F.col("path"), "/").alias("slashes"), tail.alias("tail")).distinct()
    found = [F.struct(*[F.lit(v).alias(k) for k, v in r.asDict().items()]) for r in sorted(shapes.collect())]
    return F.array(*found) if found else F.expr("filter(array(struct(0 AS labels, 0 AS slashes, 0 AS tail)), s -> false)")


#: Digests of a URL's host suffixes and path prefixes, one for each shape that the URL is long enough for.
EXPRESSIONS = """
transform(
  filter(shapes, s -> s.labels <= n_labels AND s.slashes <= n_slashes),
  s -> sha2(concat(
    substring_index(host, '.', -s.labels), '?',
    substr(path, 1, if(s.slashes > 0, length(substring_index(path, '/', s.slashes)) + 1, 0) + s.tail)
  ), 256)
)"""


def judged_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", default: str = ALLOW) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``, by its column ``url``.

    ``rules`` has the columns ``verdict`` (allow or block), ``host`` and
    ``path``. ``rule`` is the deciding rule's host and path; where none fits it
    is null, and the verdict is ``default``.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    counted = urls.select("*", (occurrences(F.col("host"), ".") + 1).alias("n_labels"), occurrences(F.col("path"), "/").alias("n_slashes"), rule_shapes(rules).alias("shapes"))
    expressions = counted.select(key, "host", "path", F.posexplode_outer(F.expr(EXPRESSIONS)).alias("number", "digest"))
    probes = expressions.withColumn("short", F.substring("digest", 1, SHORT))
    listed = hashed_rules(rules)
    if rules.count() <= BROADCAST_ROWS:
        met = probes.join(F.broadcast(listed), "short", "left")
    else:
        salted = listed.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        met = probes.withColumn("salt", F.pmod(F.xxhash64(key, "path"), F.lit(SALTS)).cast("int")).join(salted, ["short", "salt"], "left")
    best = F.array_max(F.expr("filter(rules, r -> r.digest = digest)").alias("fitting"))
    copies = F.sum(F.when(F.coalesce("number", F.lit(0)) == 0, 1).otherwise(0))
    judged = met.withColumn("best", best).groupBy(key, "host", "path").agg(copies.alias("copies"), F.max("best").alias("best"))
    return judged.select(key, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"), F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


def allowed_pages(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """The rows of ``pages`` whose URL is not blocked, with their own columns."""
    blocked = judged_urls(pages.select("url", F.lit(0).alias("page_id")), rules, default=default).where(F.col("verdict") == BLOCK)
    host, path = host_and_path(F.col("page.url"))
    rows = pages.select(F.struct("*").alias("page")).select("page", host.alias("host"), path.alias("path"))
    return rows.join(blocked.select("host", "path").distinct(), ["host", "path"], "left_anti").select("page.*")
