"""Web addresses judged by rules for hosts and paths, and by a list of single addresses.

Rules are few and given as arguments. The list may be long: a blocked Bloom filter of its canonical
addresses goes to all tasks and passes those that may be listed to an exact join, which removes the
false positives. The filter never grows beyond MAX_BLOCKS; a longer list only sends more addresses
to the join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.session import materialize

WORDS = 8  # of 64 bits in a block; an address sets one bit in each
BITS_PER_ADDRESS = 16
MAX_BLOCKS = 1 << 20  # 64 MiB

#: Query parameters that say where a visitor came from, not what the page shows.
TRACKING = "^(utm_[^=]*|gclid|fbclid|ref)(=|$)"


class Rule(NamedTuple):
    """Holds for a host with its subdomains, and for paths that start with path."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What stands between :// and the path, query or fragment, A-Z lower-cased; empty without ://."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """One spelling for addresses that show the same page; null without ://.

    Left out are the scheme, user name, default port, leading www., slashes at the end, fragment and
    TRACKING parameters; the other parameters are sorted.
    """
    host = F.regexp_replace(host_of(url), r"^.*@|^www\.|:(80|443)?$", "")
    query = F.split(F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_join(F.sort_array(F.filter(query, lambda q: (q != "") & ~q.rlike(TRACKING))), "&")
    plain = F.concat(host, F.regexp_replace(path_of(url), "/+$", ""))
    return F.when(F.contains(url, F.lit("://")), F.concat(plain, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(F.lit(""))))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as struct (rule, verdict); null if none does."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        chosen = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


class BlockedFilter:
    """A Bloom filter whose bits for one address all lie in one block."""

    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks

    @classmethod
    def of(cls, addresses: DataFrame) -> BlockedFilter:
        """The filter of the column canonical; Spark combines each block's bits before they are gathered."""
        size = min(MAX_BLOCKS, 1 + addresses.count() * BITS_PER_ADDRESS // (64 * WORDS))
        place, bits = cls.hashes(F.col("canonical"))
        bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
        words = addresses.groupBy(F.pmod(place, F.lit(size)).alias("block")).agg(*(F.bit_or(bit(i)).alias(f"w{i}") for i in range(WORDS))).toArrow()
        blocks = np.zeros((size, WORDS), np.int64)
        blocks[words["block"].to_numpy()] = np.column_stack([words[f"w{i}"].to_numpy() for i in range(WORDS)])
        return cls(blocks)

    @staticmethod
    def hashes(address: Column) -> tuple[Column, Column]:
        return F.xxhash64(address), F.xxhash64(address, F.lit(1))

    def may_hold(self, place: np.ndarray, bits: np.ndarray) -> np.ndarray:
        shifts = (bits[:, None] >> np.arange(0, 6 * WORDS, 6)) & 63
        return ((self.blocks[place % len(self.blocks)] >> shifts) & 1).all(axis=1)


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = (), id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """(id_column, host, path, rule, verdict) for every row of pages; verdict is allow or block.

    The longest fitting rule decides; without one, an address is blocked if the list (column url)
    holds its canonical form. Null addresses and those without :// have empty host and path and are
    allowed. Repeated rows are judged each; other columns of pages are left out; an empty list blocks
    nothing.
    """
    addresses = materialize(listed.select(canonical_url(F.col("url")).alias("canonical")).where("canonical is not null").distinct(), "listed_urls")
    shared = pages.sparkSession.sparkContext.broadcast(BlockedFilter.of(addresses))

    @F.pandas_udf("boolean")
    def may_be_listed(places: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for place, bits in places:
            yield pd.Series(shared.value.may_hold(place.to_numpy(), bits.to_numpy()))

    url = F.col(url_column)
    parts = pages.select(F.col(id_column), host_of(url).alias("host"), path_of(url).alias("path"), canonical_url(url).alias("canonical"))
    ruled = parts.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    tested = materialize(ruled.withColumn("possible", may_be_listed(*BlockedFilter.hashes(F.col("canonical"))) & F.col("fit").isNull() & F.col("canonical").isNotNull()), "tested_urls")
    # The hits may share few addresses; the listed side is unique, so adaptive execution can split them.
    hits = tested.where("possible").join(addresses.withColumn("listed", F.lit(True)), "canonical", "left")
    judged = hits.unionByName(tested.where("not possible").withColumn("listed", F.lit(False)))
    verdict = F.coalesce("fit.verdict", F.when(F.col("listed"), F.lit("block")).otherwise(F.lit("allow")))
    return judged.select(id_column, "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"))
