"""Block and allow rules for web addresses, each for a host with its subdomains and the start of a path.

A host's labels in reverse order make a key: ``example.net`` becomes ``net.example.``, and all its
subdomains start with that.  A rule's host is thus an interval of keys, and intervals either
nest or lie apart.  Addresses and rules are sorted together, and a task goes through them once
with a stack of the hosts it is in; the rules of these hosts are all that can fit.

Work is cut at sampled keys.  A host with most of the addresses covers several cuts, and its
addresses are dealt out among the parts between them.  A rule goes to every part that its
interval reaches, so results don't depend on where the cuts lie.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Keys are sampled for the cuts: so many for each part.  They decide only how even the parts are.
SAMPLES = 20


def lower_case(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other signs as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host and path of an address as written; both are empty without a ``://``.

    The host is what follows ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case, with a port if there is one.
    """
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return lower_case(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """The labels of a host in reverse order, each followed by a full stop; '' stays ''."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def cuts(addresses: DataFrame, parts: int) -> list[str]:
    """Keys that part the column ``key`` into about ``parts`` even ranges; a frequent key may come several times.

    Only a sample of fixed size for each part reaches the driver.
    """
    sample = sorted(r.key for r in addresses.select("key", "spread").orderBy("spread").limit(SAMPLES * parts).collect())
    return sample[SAMPLES::SAMPLES]


class Stack:
    """The hosts whose intervals hold the present key, each with its rules by path."""

    def __init__(self) -> None:
        self.hosts: list[tuple[str, dict[str, tuple[str, str]], list[int]]] = []

    def go_to(self, key: str) -> None:
        while self.hosts and not key.startswith(self.hosts[-1][0]):
            self.hosts.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        self.go_to(key)
        if not self.hosts or self.hosts[-1][0] != key:
            self.hosts.append((key, {}, []))
        _, rules, lengths = self.hosts[-1]
        # Of two verdicts for the same rule, "block" holds.
        if rules.get(path, ("", ""))[1] != "block":
            rules[path] = (rule, verdict)
        if len(path) not in lengths:
            lengths.append(len(path))

    def longest(self, key: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits, by host and path together; of equals, the one with the longer host."""
        self.go_to(key)
        found: tuple[str | None, str | None] = (None, None)
        size = -1
        for _, rules, lengths in reversed(self.hosts):
            for n in lengths:
                rule = rules.get(path[:n]) if n <= len(path) else None
                if rule and len(rule[0]) > size:
                    found, size = rule, len(rule[0])
        return found


def judge(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A rule fits its host and all subdomains where the
    address's path starts with the rule's; the longest one decides.  Addresses that no rule fits, those that are null or have no
    host included, get the verdict ``otherwise`` and no rule.  Nulls in a rule's host or path count as empty, a rule without a host
    fits every host, and one without a verdict is ignored.  Keys may be null or repeat, and other columns of both tables play no part.
    """
    host, path = host_and_path(F.col(url))
    addresses = pages.select(F.col(key).alias("id"), host.alias("host"), path.alias("path"))
    # Where a row goes must depend on the row alone, so that a repeated task deals it out the same way.
    addresses = addresses.withColumns({"key": host_key(F.col("host")), "spread": F.xxhash64("id", "host", "path")})
    names = F.coalesce(lower_case(F.col("host")), F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path")
    ruled = rules.select(*names, F.lower("verdict").alias("verdict")).filter("verdict IS NOT NULL").distinct()
    at = cuts(addresses, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A part for each address, and for each rule all parts that its interval reaches."""
        for batch in batches:
            parts = []
            for k, spread, verdict in zip(*(batch.column(c).to_pylist() for c in ("key", "spread", "verdict"))):
                if verdict is None:
                    low, high = bisect_left(at, k), bisect_right(at, k)
                    parts.append([low + spread % (high - low + 1)])
                else:
                    # The sign after the full stop is the slash, so it ends the interval.
                    high = bisect_left(at, k[:-1] + "/") if k else len(at)
                    parts.append(list(range(bisect_left(at, k), high + 1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parts, pa.list_(pa.int32()))], names=[*batch.schema.names, "parts"])

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack, part = Stack(), None
        for batch in batches:
            found = []
            columns = [batch.column(c).to_pylist() for c in ("part", "key", "host", "path", "verdict")]
            for p, k, host, path, verdict in zip(*columns):
                if p != part:
                    stack, part = Stack(), p
                if verdict is None:
                    found.append(stack.longest(k, path))
                else:
                    stack.add(k, path, host + path, verdict)
            kept = batch.filter(pc.is_null(batch.column("verdict")))
            rule, verdict = (pa.array([f[i] for f in found], pa.string()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([*(kept.column(c) for c in ("id", "host", "path")), rule, verdict], names=["id", "host", "path", "rule", "verdict"])

    markers = ruled.withColumns({"id": F.lit(None).cast(addresses.schema["id"].dataType), "key": host_key(F.col("host")), "spread": F.lit(None).cast("long")})
    both = addresses.withColumn("verdict", F.lit(None).cast("string")).unionByName(markers)
    dealt = both.mapInArrow(deal, StructType([*both.schema, *StructType.fromDDL("parts array<int>")]))
    dealt = dealt.withColumn("part", F.explode("parts")).drop("parts", "spread")
    # Nulls come last, so that a host's rules are known before its addresses are judged.
    ordered = dealt.repartition("part").sortWithinPartitions("part", "key", F.col("verdict").asc_nulls_last())
    judged = ordered.mapInArrow(sweep, StructType([addresses.schema["id"], *StructType.fromDDL("host string, path string, rule string, verdict string")]))
    return judged.select(F.col("id").alias(key), "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
