"""Allow and block rules on hosts and paths, applied to many URLs at once."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.common import lower_ascii

#: Ends the host in a key; sorts before every character of a host or path.
_END = "\x01"
_HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _key(host: Column, path: Column) -> Column:
    """The host's labels from the last to the first, then the path. All URLs that
    a rule covers on one host form one interval in the order of these keys."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit(_END), path)


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Every rule with the rules that enclose it.

    ``rules`` has ``host``, ``path`` and ``verdict``. Returns ``key`` and
    ``stack``: the structs (size, key, rule, verdict) of the rule itself and of
    every rule whose interval holds its own. Of rules stated twice, a blocking
    one counts.
    """
    own = (
        rules.select(
            _key(lower_ascii(F.col("host")), F.col("path")).alias("key"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        )
        .groupBy("key")
        .agg(F.max(F.struct("verdict", "rule")).alias("named"))
    )
    lengths = F.sequence(F.instr("key", _END), F.length("key"))
    prefixes = own.select("key", F.explode(F.transform(lengths, lambda n: F.substring("key", 1, n))).alias("outer"))
    outer = own.select(
        F.col("key").alias("outer"),
        F.struct(
            F.length("named.rule").alias("size"), "key", F.col("named.rule").alias("rule"), "named.verdict"
        ).alias("entry"),
    )
    return prefixes.join(outer, "outer").groupBy("key").agg(F.collect_list("entry").alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", slices: int | None = None) -> DataFrame:
    """Judge every URL by the longest rule that covers it.

    A rule covers its host and all subdomains where the URL's path starts with
    the rule's path. Host: what stands between the first ``://`` and the next
    ``/``, ``?``, ``#`` or the end, A-Z in lower case; path: what follows up to
    ``?``, ``#`` or the end; both are empty for a null URL or one without
    ``://``. Of equally long rules the one on the longer host counts. Without a
    rule the verdict is ``default``.

    Each URL is looked up under its host and under each parent domain. Rules and
    look-ups are sorted together by key and swept once: the rule that started
    last brings its stack of enclosing rules, and those that still cover the URL
    are compared. URLs are dealt to ``slices`` sweeps by hash (default: eight a
    shuffle partition), whatever their host, and every sweep sees all rules.

    Returns the rows of ``pages`` with ``host``, ``path``, ``rule`` and
    ``verdict``, which replace columns of the same names. ``pages`` should bring
    only the columns wanted in the result, as they pass through the sort.
    """
    spark = pages.sparkSession
    slices = slices or 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    row = F.struct(*names)
    part = lambda group: F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
    looked_up = pages.select(
        row.alias("row"), lower_ascii(part(1)).alias("host"), part(2).alias("path"), F.split(lower_ascii(part(1)), r"\.", -1).alias("labels")
    )
    # Repeated rows are judged once and given back as often as they came.
    looked_up = looked_up.groupBy("row", "host", "path", "labels").agg(F.count("*").alias("copies"))
    parents = F.transform(
        F.sequence(F.lit(1), F.size("labels")),
        lambda n: F.array_join(F.slice("labels", n, F.size("labels")), "."),
    )
    events = looked_up.select(
        F.pmod(F.xxhash64("row"), F.lit(slices)).alias("slice"),
        F.explode(parents).alias("domain"),
        "row", "host", "path", "copies",
    ).withColumn("key", _key(F.col("domain"), F.col("path")))
    starts = rule_stacks(rules).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    sweep = Window.partitionBy("slice").orderBy("key", F.col("stack").isNull())
    swept = (
        events.drop("domain").unionByName(starts.withColumn("slice", F.col("slice").cast("long")), allowMissingColumns=True)
        .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
        .where("row is not null")
        .withColumn("best", F.array_max(F.filter("stack", lambda rule: F.startswith(F.col("key"), rule["key"]))))
        .groupBy("slice", "row", "host", "path", "copies")
        .agg(F.max("best").alias("best"))
    )
    return swept.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(
        *[F.col("row")[c].alias(c) for c in names],
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def rules_table(spark, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """A table of rules (host, path, verdict), for :func:`judge_urls`."""
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")
