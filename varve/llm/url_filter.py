"""Allow or block URLs using host and path rules.

Rules are indexed in a sorted digest array that each executor memory-maps, so pages are evaluated
without a shuffle. Rule sets too large for an executor's disk are joined to the pages instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_or,
    col,
    collect_set,
    concat,
    explode,
    expr,
    isnotnull,
    left,
    lit,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from varve.llm.digest_array import (
    MAX_ROWS,
    ROWS_PER_SHARD,
    DigestArray,
    build_digest_array,
)
from varve.llm.documents import sanitise_text
from varve.llm.sharing import store
from varve.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
URL_KEY_COLUMNS = ("host", "path")
# Each rule needs up to two index rows: one for the rule and one for its host.
MAX_INDEXED_RULES = MAX_ROWS // 2


@dataclass(frozen=True)
class UrlFilter:
    """Matches URLs against indexed rules by host (including subdomains) and path prefix.

    The rule with the longest combined host and path takes precedence. Ties are broken by
    preferring block rules, then the longer host.
    """

    entries: DigestArray
    longest_host: int

    def judge(self, url_col: str = "url", default: str = ALLOW) -> Column:
        """Evaluate the rules against `url_col` and return a struct with these fields:

            host: the text after the first "://" up to "/", "?" or "#", with A-Z lowercased.
            path: the text after the host up to "?" or "#".
            rule: the host and path of the best matching rule, or null.
            verdict: that rule's verdict, or `default` if no rule matches.

        A URL that is null or lacks "://" has an empty host and path and matches no rule. Each result
        depends only on the row's full URL, so duplicate rows and other columns have no effect.
        """

        @arrow_udf("rule string, blocks boolean")
        def find_best_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            return self._winners(hosts.to_pylist(), paths.to_pylist())

        url_parts = _parse_host_and_path(url_col)
        return struct(
            *url_parts, *_rule_and_verdict(find_best_rule(*url_parts), default)
        )

    def _winners(self, hosts: list[str], paths: list[str]) -> pa.Array:
        domains = [
            (row, domain)
            for row, host in enumerate(hosts)
            for domain in self._domains(host)
        ]
        host_matches = self.entries.find([domain for _, domain in domains]).to_pydict()
        prefixes = []
        for query_index, lengths in zip(
            host_matches["asked"], host_matches["path_lengths"]
        ):
            row, domain = domains[query_index]
            prefixes += [
                (row, domain, paths[row][:n]) for n in lengths if n <= len(paths[row])
            ]
        rule_matches = self.entries.find(
            [domain + path for _, domain, path in prefixes]
        ).to_pydict()

        ranked = sorted(
            (
                len(rule),
                is_block,
                len(prefixes[query_index][1]),
                prefixes[query_index][0],
                rule,
            )
            for query_index, rule, is_block in zip(
                rule_matches["asked"], rule_matches["key"], rule_matches["blocks"]
            )
            if is_block is not None
        )
        best_matches = {row: (rule, is_block) for _, is_block, _, row, rule in ranked}
        result_type = pa.struct({"rule": pa.string(), "blocks": pa.bool_()})
        return pa.array(
            [best_matches.get(row, (None, None)) for row in range(len(hosts))],
            result_type,
        )

    def _domains(self, host: str) -> Iterator[str]:
        """Yield the host and its parent domains, shortest first, until no rule host is long enough."""
        dot_index = len(host)
        while dot_index >= 0 and len(host) - dot_index <= self.longest_host:
            dot_index = host.rfind(".", 0, dot_index)
            yield host[dot_index + 1 :]


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = ALLOW,
    max_indexed_rules: int = MAX_INDEXED_RULES,
) -> DataFrame:
    """Return each row of `pages` as a `row` struct, with the four fields of `UrlFilter.judge`.

    `rules` follows the schema in `index_rules` and may be any size. Up to `max_indexed_rules` rules
    are indexed; larger rule sets use a join, which shuffles the pages but gives the same result.
    Duplicate pages are preserved, any column names are allowed, and empty input gives empty output.
    """
    row = struct("*").alias("row")
    if rules.count() <= max_indexed_rules:
        evaluated = pages.select(
            row, index_rules(rules).judge(url_col, default).alias("judged")
        )
        return evaluated.select("row", "judged.*")
    parsed = pages.select(row, *_parse_host_and_path(url_col))
    best_matches = _match_rules_by_join(
        parsed.select(*URL_KEY_COLUMNS).distinct(), _normalise_rules(rules)
    )
    evaluated = lookup_join(parsed, best_matches, *URL_KEY_COLUMNS)
    return evaluated.select(
        "row", *URL_KEY_COLUMNS, *_rule_and_verdict(col("winner"), default)
    )


def index_rules(
    rules: DataFrame, rows_per_shard: int = ROWS_PER_SHARD, digest_bits: int = 64
) -> UrlFilter:
    """Build a `UrlFilter` from rules with `host`, `path` and `verdict` ("allow" or "block") columns.

    A null path is treated as empty and matches every path. Rules are deduplicated, and those that
    lack a host or verdict or can never match a URL are dropped. Any other verdict raises an error.
    """
    rules = _normalise_rules(rules)
    entries = build_digest_array(_entries(rules), rows_per_shard, digest_bits)
    return UrlFilter(entries, _max_host_length(rules))


def _match_rules_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the best rule (`winner`) for each `host` and `path` that has a match, using two joins."""
    entries = store(_entries(rules))
    # Each dot in this host suffix starts a domain that is short enough to match a rule.
    labels = split(
        expr(f"right(concat('.', host), {_max_host_length(rules) + 1})"), r"\."
    )
    domains = transform(
        F.slice(labels, 2, size(labels)),
        lambda _, i: array_join(F.slice(labels, i + 2, size(labels)), "."),
    )
    host_matches = lookup_join(
        urls.withColumn("key", explode(domains)), entries, "key", how="inner"
    )
    prefixes = transform(
        "path_lengths", lambda length: concat("key", left("path", length))
    )
    candidates = host_matches.select(
        *URL_KEY_COLUMNS, F.length("key").alias("reach"), explode(prefixes).alias("key")
    )
    rule_matches = lookup_join(
        candidates, entries.where(isnotnull("blocks")), "key", how="inner"
    )
    precedence = struct(F.length("key"), "blocks", "reach", col("key").alias("rule"))
    return rule_matches.groupBy(*URL_KEY_COLUMNS).agg(F.max(precedence).alias("winner"))


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Normalise rules to `host`, `path` and a `blocks` flag, dropping those that can never match."""
    verdict_error = raise_error(concat(lit("not a verdict: "), "verdict"))
    is_block = when(col("verdict").isin(ALLOW, BLOCK), col("verdict") == BLOCK)
    rules = rules.where(isnotnull("verdict")).select(
        _lowercase_host(sanitise_text("host")).alias("host"),
        sanitise_text("path").alias("path"),
        is_block.otherwise(verdict_error).alias("blocks"),
    )
    return rules.where(col("host").rlike(r"^[^/]+\z") & col("path").rlike(r"^(/|\z)"))


def _entries(rules: DataFrame) -> DataFrame:
    """Build one index entry per lookup `key`, which is either a host or a host plus path."""
    # Host entries store their rules' path lengths, so only prefixes of those lengths are looked up.
    host_entries = rules.select(
        col("host").alias("key"), F.length("path").alias("path_length")
    )
    rule_entries = rules.select(concat("host", "path").alias("key"), "blocks")
    by_key = host_entries.unionByName(rule_entries, allowMissingColumns=True).groupBy(
        "key"
    )
    return by_key.agg(
        collect_set("path_length").alias("path_lengths"),
        bool_or("blocks").alias("blocks"),
    )


def _max_host_length(rules: DataFrame) -> int:
    return rules.agg(zeroifnull(F.max(F.length("host")))).first()[0]


def _parse_host_and_path(url_col: str) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(sanitise_text(url_col), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return _lowercase_host(host).alias("host"), path.alias("path")


def _rule_and_verdict(best_match: Column, default: str) -> tuple[Column, Column]:
    verdict = (
        when(best_match["blocks"], BLOCK)
        .when(~best_match["blocks"], ALLOW)
        .otherwise(default)
    )
    return best_match["rule"].alias("rule"), verdict.alias("verdict")


def _lowercase_host(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)
