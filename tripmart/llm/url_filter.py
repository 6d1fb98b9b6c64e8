"""URL rules in a sorted digest array.

Rules lie in an array of 64-bit xxHash keys, sorted and memory-mapped. A url's
possible rules (each parent domain with each path prefix of a length that some
rule has) are looked up by vectorised binary search, and a hit counts only if
the rule's stored string is the same, so colliding hashes cannot block a url.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import LOWER, UPPER, mapped

ALLOW, BLOCK = "allow", "block"
MAX_RULES = 2_000_000  # rules of one array (about 100 MB); more are searched array by array


class RuleArray:
    """Rules ``(host/path, verdict)`` as sorted digests with their strings."""

    def __init__(self, rules: list[tuple[str, str]]):
        rules = sorted({rule: verdict for rule, verdict in rules}.items(), key=lambda r: _digest(r[0]))
        texts = [rule.encode() for rule, _ in rules]
        self.digests = np.array([_digest(rule) for rule, _ in rules], np.uint64)
        self.ends = np.cumsum([0] + [len(t) for t in texts])
        self.strings = np.frombuffer(b"".join(texts), np.uint8)
        self.blocks = np.array([verdict == BLOCK for _, verdict in rules], bool)
        self.longest_host = max((rule.index("/") for rule, _ in rules), default=0)
        self.path_sizes = sorted({len(rule) - rule.index("/") for rule, _ in rules})

    def __setstate__(self, state: dict) -> None:
        """A worker that receives the rules maps their arrays."""
        self.__dict__ = {k: mapped(v) if isinstance(v, np.ndarray) else v for k, v in state.items()}

    def match(self, hosts: list[str], paths: list[str]) -> tuple[list[str | None], list[str | None]]:
        """The longest rule that fits each host and path, and its verdict; None if no rule fits."""
        keys, owner = [], []
        for row, (host, path) in enumerate(zip(hosts, paths)):
            prefixes = [path[:n] for n in self.path_sizes if n <= len(path)]
            if len(host) > self.longest_host:  # only parent domains as short as some rule's
                host = host[len(host) - self.longest_host - 1:].partition(".")[2]
            while host and prefixes:
                keys += [host + p for p in prefixes]
                owner += [row] * len(prefixes)
                host = host.partition(".")[2]
        rules, verdicts = [None] * len(hosts), [None] * len(hosts)
        if keys and len(self.digests):
            wanted = np.array([_digest(k) for k in keys], np.uint64)
            first = np.searchsorted(self.digests, wanted)
            for k in np.flatnonzero(self.digests[np.minimum(first, len(self.digests) - 1)] == wanted):
                at, row = first[k], owner[k]
                while at < len(self.digests) and self.digests[at] == wanted[k]:
                    stored = self.strings[self.ends[at]:self.ends[at + 1]].tobytes().decode()
                    if stored == keys[k] and len(stored) > len(rules[row] or ""):
                        rules[row], verdicts[row] = stored, BLOCK if self.blocks[at] else ALLOW
                    at += 1
        return rules, verdicts


def _precedence(rule: str | None) -> tuple[int, int]:
    """Longer rules win; of two that are equally long, the one with the longer host."""
    return (len(rule), rule.index("/")) if rule else (0, 0)


def _digest(rule: str) -> int:
    return xxhash.xxh64_intdigest(rule)


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = ALLOW,
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    ``rules`` are pairs of ``host/path`` and allow or block. A rule fits its
    host and all subdomains if the url's path starts with the rule's path; the
    longest one wins, of two equally long ones that with the longer host, and of
    equal rules the last one. ``default`` is the verdict where none fits. A null
    url or one without ``://`` has an empty host and path, which no rule fits.
    Repeated rows are judged each; other columns are not read.
    """
    rest = F.when(F.instr(url_col, "://") > 0, F.expr(f"substr(`{url_col}`, instr(`{url_col}`, '://') + 3)"))
    rest = F.coalesce(rest, F.lit(""))
    judged = pages.select(
        F.col(id_col).alias("page_id"),
        F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER).alias("host"),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"),
        F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    rules = iter(rules)
    while part := list(islice(rules, MAX_RULES)):
        array = pages.sparkSession.sparkContext.broadcast(RuleArray(part))

        def run(batches: Iterator[pd.DataFrame], array=array) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found, verdicts = array.value.match(batch["host"].tolist(), batch["path"].tolist())
                better = [r is not None and _precedence(r) >= _precedence(old) for r, old in zip(found, batch["rule"])]
                batch["rule"] = [r if b else old for r, b, old in zip(found, better, batch["rule"])]
                batch["verdict"] = [v if b else old for v, b, old in zip(verdicts, better, batch["verdict"])]
                yield batch

        judged = judged.mapInPandas(run, judged.schema)
    return judged
