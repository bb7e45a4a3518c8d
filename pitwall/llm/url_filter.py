"""Allow and block rules for URLs, matched by a sorted sweep.

A rule for a host covers its subdomains.  With host labels in reverse order
(``net,example,``) everything that a rule's host covers starts with the same
text, so in sorted order it is one interval, and such intervals nest.  URLs
and rules are sorted together by range; each partition is read once in order
while a stack holds the rules whose intervals are open.
"""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.support import free_name
from pitwall.session import checkpoint_dir

DEFAULT_VERDICT = "allow"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty if it is null or has no ``://``.

    The host follows the first ``://`` and ends before ``/``, ``?`` or ``#``;
    A-Z become lower case.  The path ends before ``?`` or ``#``.
    """
    url = F.coalesce(url, F.lit(""))
    part = lambda pattern: F.regexp_extract(url, pattern, 1)
    host = F.translate(part(r"(?s)^.*?://([^/?#]*)"), string.ascii_uppercase, string.ascii_lowercase)
    return host, part(r"(?s)^.*?://[^/?#]*([^?#]*)")


def host_key(host: Column) -> Column:
    """Host labels in reverse order, each followed by a comma."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(","))


class OpenRules:
    """Stack of the rules whose host intervals contain the current key."""

    def __init__(self):
        self.hosts: list[tuple[str, dict[str, tuple[str, str]], list[int]]] = []

    def move_to(self, key: str) -> None:
        while self.hosts and not key.startswith(self.hosts[-1][0]):
            self.hosts.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        if not self.hosts or self.hosts[-1][0] != key:
            self.hosts.append((key, {}, []))
        _, paths, lengths = self.hosts[-1]
        paths[path] = (rule, verdict)
        if len(path) not in lengths:
            lengths.append(len(path))
            lengths.sort(reverse=True)

    def longest(self, path: str) -> tuple[str | None, str | None]:
        """The longest open rule whose path begins ``path``, and its verdict."""
        best: tuple[str | None, str | None] = (None, None)
        for _, paths, lengths in reversed(self.hosts):
            for length in lengths:
                found = paths.get(path[:length]) if length <= len(path) else None
                if found:
                    if best[0] is None or len(found[0]) > len(best[0]):
                        best = found
                    break
        return best


def _sweep(batches):
    rules, part = OpenRules(), None
    for batch in batches:
        urls, found = [], []
        columns = [batch.column(c).to_pylist() for c in ("part", "key", "is_url", "path", "rule", "verdict")]
        for i, (now, key, is_url, path, rule, verdict) in enumerate(zip(*columns)):
            if now != part:
                rules, part = OpenRules(), now
            rules.move_to(key)
            if is_url:
                urls.append(i)
                found.append(rules.longest(path))
            else:
                rules.add(key, path, rule, verdict)
        kept = batch.take(pa.array(urls, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [kept.column("row"), kept.column("host"), kept.column("path"), *(pa.array([f[k] for f in found], pa.string()) for k in (0, 1))],
            ["row", "host", "path", "rule", "verdict"],
        )


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` and the ``verdict`` to every page.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host
    and all subdomains if the URL's path starts with the rule's path; of
    several the longest (host and path together) decides, of equally long ones
    that of the longer host.  Pages that no rule fits have a null ``rule`` and
    the ``default`` verdict.  Rules with a null are left out; of a rule given
    twice with different verdicts the alphabetically last counts.  All columns
    travel with the sort, so select those needed first.  New columns whose
    names are taken get a trailing underscore.
    """
    checkpoint_dir(pages.sparkSession)
    host, path = host_and_path(F.col(url_column))
    named = pages.select(F.struct(*pages.columns).alias("row"), host.alias("host"), path.alias("path"))
    text = F.lit(None).cast("string")
    urls = named.select(host_key(F.col("host")).alias("key"), F.lit(True).alias("is_url"), "path", text.alias("rule"), text.alias("verdict"), "host", "row")
    listed = (
        rules.where("host is not null and path is not null and verdict is not null")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(host_key(F.col("host")).alias("key"), F.lit(False).alias("is_url"), "path", F.concat("host", "path").alias("rule"), "verdict")
    )
    spread = F.when(F.col("is_url"), F.rand(7))  # lets the pages of one host lie in several partitions
    ranged = (
        urls.unionByName(listed, allowMissingColumns=True)
        .repartitionByRange("key", "is_url", spread)
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    labels = F.split(F.col("first"), ",")
    above = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), ","), F.lit(",")))
    opened = ranged.groupBy("part").agg(F.min("key").alias("first")).select("part", F.explode(above).alias("key")).join(listed, "key")
    judged = (
        ranged.unionByName(opened, allowMissingColumns=True)
        .repartition("part")
        .sortWithinPartitions("part", "key", "is_url")
        .mapInArrow(_sweep, ranged.select("row", "host", "path", "rule", "verdict").schema)
    )
    new = {c: free_name(pages, c) for c in ("host", "path", "rule", "verdict")}
    return judged.select("row.*", *[(F.coalesce(c, F.lit(default)) if c == "verdict" else F.col(c)).alias(name) for c, name in new.items()])
