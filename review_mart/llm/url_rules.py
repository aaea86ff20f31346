"""Judging URLs by host and path rules with a sort-merge range join.

A host written backwards (``org.example.www.``) starts with the key of every
domain above it.  A rule's host is therefore an interval of the sorted keys, and two
intervals nest or are apart.  URLs and rules are sorted together; a sweep keeps the
open rules on a stack and judges each URL by those.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from review_mart.llm.stored import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    return (
        F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    )


def backwards(host: str) -> Column:
    """``www.example.org`` as ``org.example.www.``; the empty host stays empty."""
    return F.when(F.col(host) == "", "").otherwise(F.concat(F.concat_ws(".", F.reverse(F.split(host, r"\."))), F.lit(".")))


class OpenRules:
    """The rules whose host interval holds the current key, outermost first."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, dict[str, tuple[str, str]]]] = []

    def move_to(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def add(self, key: str, host: str, path: str, verdict: str) -> None:
        self.move_to(key)
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}))
        self.stack[-1][1][path] = (host + path, verdict)

    def judge(self, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits; of two as long, the one with the longer host."""
        best: tuple[str | None, str | None] = (None, None)
        for _, rules in self.stack:
            fits = next((rules[path[:n]] for n in sorted({len(p) for p in rules}, reverse=True) if path[:n] in rules), None)
            if fits and len(fits[0]) >= len(best[0] or ""):
                best = fits
        return best


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, rules = None, OpenRules()
    for batch in batches:
        found = []
        for at, is_url, key, host, path, verdict in zip(*(batch.column(c).to_pylist() for c in ("part", "is_url", "key", "host", "path", "verdict")), strict=True):
            if at != part:
                part, rules = at, OpenRules()
            if is_url:
                rules.move_to(key)
                found.append(rules.judge(path))
            else:
                rules.add(key, host, path, verdict)
        urls = batch.filter(batch.column("is_url"))
        yield pa.RecordBatch.from_arrays(
            [urls.column("page_id"), urls.column("host"), urls.column("path"), *(pa.array([f[k] for f in found], pa.string()) for k in (0, 1))],
            ["page_id", "host", "path", "rule", "verdict"],
        )


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Judge every page's url: page_id, host, path, rule, verdict.

    ``rules`` has host, path and verdict (allow or block).  A rule fits its host and
    all subdomains if the url's path starts with the rule's; the longest wins, and a
    rule given with both verdicts blocks.  A url that no rule fits gets ``otherwise``
    and a null rule; so does a null url or one without ``://``, whose host and path are
    empty.  Repeated pages each give a row; other columns are ignored.

    Rules need not fit in memory: each range of the sort gets the rules that start
    in it and those still open at its first key, which a join on that key's
    ancestors finds.  Pages of one busy host are spread over ranges by their path.
    """
    host, path = url_parts("url")
    order = ["key", "is_url", "path", "page_id"]
    urls = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path")).fillna("", ["host", "path"])
    urls = urls.select("page_id", "host", "path", F.lit(None).cast("string").alias("verdict"), backwards("host").alias("key"), F.lit(True).alias("is_url"))
    kind = pages.schema["page_id"].dataType
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rules = rules.select(F.lit(None).cast(kind).alias("page_id"), "host", "path", "verdict", backwards("host").alias("key"), F.lit(False).alias("is_url"))
    ranges = stored(urls.unionByName(rules).repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "url-ranges")

    labels = F.split("head", r"\.")
    above = F.transform(F.sequence(F.lit(0), F.size(labels) - 1), lambda n: F.array_join(F.slice(labels, 1, n), "."))
    heads = ranges.groupBy("part").agg(F.min("key").alias("head")).select("part", F.explode(above).alias("up"))
    heads = heads.select("part", F.when(F.col("up") == "", "").otherwise(F.concat("up", F.lit("."))).alias("key"))
    still_open = ranges.where(~F.col("is_url")).drop("part").join(heads, "key").select(ranges.columns)

    swept = ranges.unionByName(still_open).repartition("part").sortWithinPartitions("part", *order)
    judged = swept.mapInArrow(_sweep, f"page_id {kind.simpleString()}, host string, path string, rule string, verdict string")
    return judged.fillna(otherwise, ["verdict"])
