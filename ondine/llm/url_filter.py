"""Allow and block lists for URLs, matched in a trie over host labels and path segments."""

from __future__ import annotations

import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most rules that are sent to the executors; longer lists are refused.
MAX_RULES = 1_000_000
_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.S)
_UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    found = _URL.search(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


def _segments(path: str) -> list[str]:
    """The path cut behind each ``/``."""
    return re.findall(r"[^/]*/|[^/]+", path)


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """Nest the rules ``(verdict, host/path)`` by reversed host labels, then path segments.

    A node's keys are the next labels; key ``/`` leads from a host to its paths. In a path
    node, key None maps the last, possibly cut, segment of a rule to the rule.
    """
    root: dict = {}
    for count, (verdict, rule) in enumerate(rules, 1):
        if count > MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} URL rules")
        host, slash, path = rule.partition("/")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault("/", {})
        *whole, last = _segments(slash + path) or [""]
        for segment in whole:
            node = node.setdefault(segment, {})
        node.setdefault(None, {})[last] = (rule, verdict)
    return root


def match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The longest rule that fits the URL and its verdict, or None."""
    best, node, segments = None, trie, _segments(path)
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        at = node.get("/")
        for segment in [*segments, ""]:
            if at is None:
                break
            for end, found in at.get(None, {}).items():
                if segment.startswith(end) and (best is None or len(found[0]) > len(best[0])):
                    best = found
            at = at.get(segment)
    return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow") -> DataFrame:
    """Judge every row's ``url`` by the longest fitting rule.

    ``rules`` are pairs of a verdict and a text ``host/path``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's. Returns ``page_id, host, path, rule,
    verdict``; without a fitting rule, ``rule`` is null and the verdict is ``default``. A null
    URL, or one without ``://``, has an empty host and path. Other columns are ignored, and
    repeated rows are judged each.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judged(urls: pd.Series) -> pd.DataFrame:
        rows = []
        for url in urls:
            host, path = split_url(url)
            rows.append((host, path, *(match(trie.value, host, path) or (None, default))))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    return pages.select("page_id", judged("url").alias("found")).select("page_id", "found.*")
