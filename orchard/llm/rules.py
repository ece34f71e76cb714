"""Quality rules as a short-circuit cascade.

Each rule rejects a text or lets it pass; a text is kept if no rule rejects
it. The verdict doesn't depend on the order of the rules, but the work does:
on a bounded random sample every rule is timed by itself and its rejections
are counted, and the cascade then tries the rule with the most rejections per
second first and stops at the first rejection.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.text import utf8

_SYMBOLS = b"#*$%&|<>"
_BLANKS = b" \t\n\r\x0b\x0c"
_NOT_LEADING = bytes(range(0x80, 0xC0))  # continuation bytes of UTF-8
_CAPITALS = bytes(range(65, 91))
_SMALL = bytes(range(97, 123))


class TextProfile:
    """Counts of one UTF-8 text, each computed when a rule first asks."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        return len(self.text.translate(None, _BLANKS + _NOT_LEADING))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, _SYMBOLS))

    @cached_property
    def filled_lines(self) -> list[bytes]:
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.filled_lines) - len(set(self.filled_lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in a window of three words found at least twice."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:]))
        found = Counter(windows)
        if len(found) == len(windows):
            return 0
        covered, upto = 0, 0
        for at, window in enumerate(windows):
            if found[window] > 1:
                covered += at + 3 - max(at, upto)
                upto = at + 3
        return covered

    @cached_property
    def top_word_count(self) -> int:
        return max(Counter(self.words).values(), default=0)

    @cached_property
    def shouted_words(self) -> int:
        """Words that end in two exclamation marks."""
        return self.text.count(b"!! ") + self.text.count(b"!!\n") + self.text.endswith(b"!!")

    @cached_property
    def capitals(self) -> int:
        return len(self.text) - len(self.text.translate(None, _CAPITALS))

    @cached_property
    def small_letters(self) -> int:
        return len(self.text) - len(self.text.translate(None, _SMALL))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextProfile], bool]


#: A text needs 50 words, and at most half of them may lie in repeated windows.
BASE_RULES = (
    Rule("few_words", lambda t: t.n_words < 50),
    Rule("repeated_windows", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
)

#: Shares of junk above which web text is commonly dropped.
JUNK_RULES = (
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > len(t.filled_lines)),
    Rule("one_word", lambda t: 5 * t.top_word_count > t.n_words),
    Rule("shouting", lambda t: 10 * t.shouted_words > t.n_words),
    Rule("capitals", lambda t: t.capitals > t.small_letters),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words),
)

PRODUCTION_RULES = BASE_RULES + JUNK_RULES


def rule_costs(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = PRODUCTION_RULES,
               sample_rows: int = 2000, seed: int = 7) -> list[dict]:
    """Seconds and rejections of every rule on about ``sample_rows`` random
    rows; one record for each rule, none for an empty table."""
    rows = docs.count()
    if not rows:
        return []
    names = [rule.name for rule in rules]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spent, hits = [0.0] * len(rules), [0] * len(rules)
            for raw in batch["text"]:
                for at, rule in enumerate(rules):
                    profile, began = TextProfile(raw), time.thread_time()
                    hits[at] += bool(rule.rejects(profile))
                    spent[at] += time.thread_time() - began
            yield pd.DataFrame({"rule": names, "seconds": spent, "rejected": hits})

    share = min(1.0, sample_rows / rows)
    found = (docs.select(utf8(text).alias("text")).sample(share, seed)
             .mapInPandas(measure, "rule string, seconds double, rejected long")
             .groupBy("rule").agg(F.sum("seconds").alias("seconds"),
                                  F.sum("rejected").alias("rejected")))
    return [row.asDict() for row in found.collect()]


def ordered_by_yield(rules: tuple[Rule, ...], costs: list[dict]) -> tuple[Rule, ...]:
    """Rules with the most rejections per second first, ties by name."""
    gain = {c["rule"]: c["rejected"] / max(c["seconds"], 1e-9) for c in costs}
    return tuple(sorted(rules, key=lambda rule: (-gain.get(rule.name, 0.0), rule.name)))


def passes(text: str, cascade: tuple[Rule, ...]) -> Column:
    """True where no rule of the cascade rejects the text (null: empty)."""

    @F.pandas_udf("boolean")
    def judge(texts: pd.Series) -> pd.Series:
        return pd.Series([not any(rule.rejects(profile) for rule in cascade)
                          for profile in map(TextProfile, texts)], dtype=bool)

    return judge(utf8(text))


def keep_good_texts(docs: DataFrame, text: str = "text",
                    rules: tuple[Rule, ...] = PRODUCTION_RULES) -> DataFrame:
    """The rows whose text no rule rejects, with all their columns.

    A null text counts as empty and is rejected by ``few_words``; repeated
    rows get the same verdict; an empty table stays empty.
    """
    cascade = ordered_by_yield(rules, rule_costs(docs, text, rules))
    return docs.where(passes(text, cascade))


def quality_report(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   base: tuple[Rule, ...] = BASE_RULES,
                   junk: tuple[Rule, ...] = JUNK_RULES) -> DataFrame:
    """One row per input row: the key, the counts that the base rules and
    reports use, ``base_failed`` and ``kept``.

    The counts are wanted for every text, so the base rules cost nothing more
    here; the cascade runs for the texts that pass them.
    """
    cascade = ordered_by_yield(junk, rule_costs(docs, text, junk))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    @F.pandas_udf(", ".join(f"{c} long" for c in counts) + ", base_failed boolean, kept boolean")
    def report(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for profile in map(TextProfile, texts):
            failed = any(rule.rejects(profile) for rule in base)
            kept = not failed and not any(rule.rejects(profile) for rule in cascade)
            rows.append((*(getattr(profile, c) for c in counts), failed, kept))
        return pd.DataFrame(rows, columns=[*counts, "base_failed", "kept"])

    return (docs.select(F.col(key), report(utf8(text)).alias("r"))
            .select(key, "r.*"))
