"""URL filtering with allowlist and blocklist rules."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, regexp_extract

from plaudit.llm.frames import unwrap_rows, wrap_rows
from plaudit.llm.globs import GlobSet, escape
from plaudit.llm.texts import ascii_lower, make_struct, text_udf

Verdict = Literal["allow", "block"]

# The automaton is sent to every task, and takes 64 MB when the patterns total this length.
MAX_PATTERN_BYTES = 1 << 20

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Allows or blocks URLs whose concatenated host and path match any of the ``globs``."""

    name: str
    verdict: Verdict
    globs: tuple[str, ...]


def site_rules(sites: Iterable[tuple[Verdict, str, str]]) -> list[Rule]:
    """Build rules from ``(verdict, host, path)``, sorted longest first with ties going to block.

    Each rule matches URLs on its host or any subdomain that have the given path prefix.
    """
    rules = []
    for verdict, host, path in sites:
        name = host.encode().lower().decode() + path
        suffixes = ["**"] if path else ["", "/**"]
        globs = tuple(
            prefix + escape(name) + suffix
            for prefix in ("", "*.")
            for suffix in suffixes
        )
        rules.append(Rule(name, verdict, globs))
    return sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )


def host_word_rule(name: str, *words: str) -> Rule:
    """Block hosts that contain any of ``words`` as a whole word followed by a dot or hyphen."""
    globs = [
        f"{prefix}{escape(word)}{suffix}{path}"
        for word in words
        for prefix in ("", "*.", "*-")
        for suffix in (".*", "-*")
        for path in ("", "/**")
    ]
    return Rule(name, "block", tuple(globs))


# Site categories and file types that rarely contain useful training text.
LOW_VALUE_RULES = (
    host_word_rule("adult", "adult", "porn", "xxx"),
    host_word_rule("advertising", "ads", "adserver", "spam"),
    host_word_rule("gambling", "bets", "betting", "casino"),
    host_word_rule("pharmacy", "pills"),
    Rule(
        "binary file",
        "block",
        ("*/**.exe", "*/**.gif", "*/**.jpg", "*/**.png", "*/**.zip"),
    ),
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = LOW_VALUE_RULES,
    default: Verdict = "allow",
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the first matching ``rule`` and its ``verdict``.

    The host follows the first ``://`` and has A-Z lowercased; the path ends at ``?`` or ``#``.
    See :class:`~plaudit.llm.globs.GlobSet` for the pattern syntax. If no rule matches, ``rule`` is
    null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Long URLs are matched without
    truncation. Rows are classified independently on their URL, so no shuffle is needed.
    """
    globs = [glob for rule in rules for glob in rule.globs]
    if sum(len(glob.encode()) for glob in globs) > MAX_PATTERN_BYTES:
        raise ValueError(
            f"Apply more than {MAX_PATTERN_BYTES} bytes of patterns in several passes"
        )
    automaton = GlobSet(globs)
    rules_by_glob = [rule for rule in rules for _ in rule.globs]
    outcomes = make_struct(
        rule=pa.array([None, *(rule.name for rule in rules_by_glob)], pa.string()),
        verdict=pa.array([default, *(rule.verdict for rule in rules_by_glob)]),
    )
    classify_udf = text_udf(
        lambda urls: outcomes.take(automaton.first_match(urls) + 1),
        "struct<rule: string, verdict: string>",
    )
    host, path = (regexp_extract("url", _HOST_AND_PATH, group) for group in (1, 2))
    classified = (
        wrap_rows(pages, url="coalesce(string(url), '')")
        .withColumns({"host": ascii_lower(host), "path": path})
        .withColumn("outcome", classify_udf(concat("host", "path")))
    )
    return unwrap_rows(
        classified,
        host="host",
        path="path",
        rule="outcome.rule",
        verdict="outcome.verdict",
    )
