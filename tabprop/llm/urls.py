"""Allow and block rules for URLs, matched by a sort-merge range join.

A host with its labels reversed (``www.example.com`` as ``com.example.www.``) turns
"this host and its subdomains" into a range of keys. Pages and rules are sorted
together; going through them once, a stack holds the rules whose ranges are open,
each nested in the one below.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprop.llm.common import range_of, sample_bounds


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """From the host's end up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(default: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, stack = None, []  # (key of the host, {path: verdict}, path lengths, longest first)
        for batch in batches:
            places, found, verdicts = [], [], []
            columns = [batch.column(i).to_pylist() for i in (0, 1, 4, 5)]
            for row, (at, key, path, verdict) in enumerate(zip(*columns)):
                if at != part:
                    part, stack = at, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if verdict is not None:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, {}, []))
                    _, paths, lengths = stack[-1]
                    paths[path] = max(verdict, paths.get(path, ""))
                    if len(path) not in lengths:
                        lengths.append(len(path))
                        lengths.sort(reverse=True)
                    continue
                best = (0, "", "", default)
                for host, paths, lengths in reversed(stack):
                    hit = next((n for n in lengths if n <= len(path) and path[:n] in paths), None)
                    if hit is not None and len(host) + hit > best[0]:
                        best = (len(host) + hit, host, path[:hit], paths[path[:hit]])
                places.append(row)
                found.append(".".join(reversed(best[1][:-1].split("."))) + best[2] if best[0] else None)
                verdicts.append(best[3])
            if places:
                kept = batch.take(pa.array(places))
                yield pa.RecordBatch.from_arrays(
                    [kept.column(2), kept.column(3), kept.column(4), pa.array(found, pa.string()), pa.array(verdicts, pa.string())],
                    ["page_id", "host", "path", "rule", "verdict"])

    return run


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` and its ``verdict`` for every page.

    ``rules`` has ``host``, ``path`` (with its leading slash) and ``verdict``. A rule fits
    its host and all subdomains if the URL's path starts with the rule's. The rule with
    the most characters wins, of equally long ones the longer host; if one host and path
    has both verdicts, block. Pages without a fitting rule get ``default`` and a null
    rule, as do null URLs. Rules without a host fit nothing. Repeated rows all stay.
    """
    ranges = 4 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    # The hash at the end lets a range boundary fall inside a single, much repeated URL.
    split = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "key", F.concat(host_key(F.col("host")), "path", F.lit("\0"), F.hex(F.xxhash64("page_id"))))
    bounds = sample_bounds(split, "key", ranges)
    keyed = rules.where("host != ''").select(
        host_key(F.col("host")).alias("key"), "host", F.coalesce("path", F.lit("")).alias("path"), "verdict")
    after = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/"))  # the first key behind the range
    dealt = keyed.withColumn("part", F.explode(F.sequence(range_of(F.col("key"), bounds), range_of(after, bounds))))
    kind = pages.schema["page_id"].dataType.simpleString()
    both = split.withColumn("part", range_of(F.col("key"), bounds)).select(
        "part", "key", "page_id", "host", "path", F.lit(None).cast("string").alias("verdict")).unionByName(
        dealt.select("part", "key", F.lit(None).cast(kind).alias("page_id"), "host", "path", "verdict"))
    return both.repartition("part").sortWithinPartitions("part", "key", F.col("verdict").isNull()).mapInArrow(
        _sweep(default), f"page_id {kind}, host string, path string, rule string, verdict string")
