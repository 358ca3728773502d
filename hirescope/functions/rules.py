"""Rule tables and their folding into column expressions.

A rule is a Java regular expression used as written: it matches a text when
it finds a match anywhere in it (``rlike``), and a NULL text matches nothing.

Ranked rules (roles, levels) have an id that is also the priority: the
matching rule with the lowest id wins.  Tag rules (languages, frameworks,
databases, skills) all count.

Rule tables are small by design (tens of rows), so the operators fold them
into one projection: a CASE chain for ranked rules and an array of
``when(rlike)`` for tags.  That needs no shuffle and no join.  A regular
expression runs only on texts whose words, which are looked up far faster,
leave it undecided (``spelled``).  The tables are
read to the driver only behind a size check (``MAX_FOLDED_RULES``).  Larger
tables are indexed by character runs that their patterns require, so that a
text meets only rules that can match it (see ``operators.matching``).
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest rule table folded into expressions; beyond it the join path is used.
MAX_FOLDED_RULES = 400


@dataclass(frozen=True)
class Rule:
    """One rule row: ``rule_id`` is None for tag rules."""

    name: str
    pattern: str
    rule_id: int | None = None


class TooManyRules(Exception):
    """Raised when a rule table exceeds the folding bound."""


def collect_rules(rules: DataFrame, name_col: str, id_col: str | None = None,
                  limit: int = MAX_FOLDED_RULES) -> list[Rule]:
    """Read a rule table to the driver, at most ``limit`` rows.

    Ranked tables come back ordered by id (the priority); tag tables by name.
    """
    cols = [F.col(name_col).alias("name"), F.col("pattern")]
    if id_col is not None:
        cols.append(F.col(id_col).cast("bigint").alias("rule_id"))
    rows = rules.select(*cols).limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRules(f"rule table has more than {limit} rows")
    out = [Rule(r["name"], r["pattern"], r["rule_id"] if id_col else None) for r in rows]
    if id_col is not None:
        return sorted(out, key=lambda r: (r.rule_id is None, r.rule_id if r.rule_id is not None else 0))
    return sorted(out, key=lambda r: (r.name is None, r.name or ""))


def collect_rule_sets(frames: dict[str, tuple[DataFrame, str, str | None]],
                      limit: int = MAX_FOLDED_RULES) -> dict[str, list[Rule]]:
    """Read several rule tables to the driver in one Spark job.

    ``frames`` maps a rule-set name to (table, name column, id column or
    None).  Raises ``TooManyRules`` when any table exceeds ``limit`` rows.
    """
    parts = None
    for key, (df, name_col, id_col) in frames.items():
        rid = F.col(id_col).cast("bigint") if id_col else F.lit(None).cast("bigint")
        part = df.select(F.lit(key).alias("rule_set"), F.col(name_col).cast("string").alias("name"),
                         F.col("pattern"), rid.alias("rule_id")).limit(limit + 1)
        parts = part if parts is None else parts.unionByName(part)
    out: dict[str, list[Rule]] = {key: [] for key in frames}
    for r in parts.collect():
        out[r["rule_set"]].append(Rule(r["name"], r["pattern"], r["rule_id"]))
    for key, (_, _, id_col) in frames.items():
        if len(out[key]) > limit:
            raise TooManyRules(f"rule table {key} has more than {limit} rows")
        if id_col:
            out[key].sort(key=lambda r: (r.rule_id is None, r.rule_id if r.rule_id is not None else 0))
        else:
            out[key].sort(key=lambda r: (r.name is None, r.name or ""))
    return out


# Characters of a required run that the index uses.
KEY_LENGTH = 4
# The pieces of a Java pattern: quantifier, start of a group, class, escape, any other character.
_PIECE = re.compile(r"(?s)(?P<many>[*?]|\{0)|(?P<more>[+{])|(?P<flags>\(\?[a-wyz]+\))|(?P<look>\(\?<?[=!])|"
                    r"(?P<open>\((?:\?(?:[:>]|<[A-Za-z]\w*>))?(?!\?))|(?P<close>\))|(?P<or>\|)|(?P<class>\[\^?\]?(?:\\.|[^\[\]\\])*\])|"
                    r"(?P<known>\\(?:[sSdDwWbBhHvVRAzZGtnrfe]|[^A-Za-z0-9]))|(?P<plain>[^\\\[(])")


def required_runs(pattern: str) -> list[str]:
    """Runs of a-z and 0-9 of which every match of ``pattern`` holds at least one, ignoring case.

    [''] if there are none or the pattern uses syntax that is not analysed.
    """
    pieces, at = [], 0
    while at < len(pattern):
        found = _PIECE.match(pattern, at)
        if not found:
            return [""]
        pieces.append((found.lastgroup, found[0]))
        at = found.end()
    pieces.append(("close", ""))
    if sum(kind in ("open", "look") for kind, _ in pieces) != sum(kind == "close" for kind, _ in pieces) - 1:
        return [""]

    def worth(runs: list[str]) -> int:
        return min(map(len, runs), default=0)

    def alternatives(i: int) -> tuple[list[str], int]:
        """What the group that begins at piece ``i`` requires, and the piece after it."""
        whole, best, run = [], [""], ""
        while True:
            kind, text = pieces[i]
            i += 1
            follows = pieces[i][0] if i < len(pieces) else ""
            if kind == "plain" and re.fullmatch("[A-Za-z0-9]", text) and follows != "many":
                run += text.lower()
                if follows != "more":
                    continue
            best, run = max(best, [run], key=worth), ""
            if kind in ("open", "look"):
                inner, i = alternatives(i)
                if kind == "open" and pieces[i][0] != "many":
                    best = max(best, inner, key=worth)
            elif kind in ("or", "close"):
                whole += best
                best = [""]
                if kind == "close":
                    return whole, i
            elif text in ("{", "{0"):
                while pieces[i][1] != "}" and i < len(pieces) - 1:
                    i += 1

    runs, end = alternatives(0)
    return sorted(set(runs)) if end == len(pieces) and worth(runs) else [""]


# A rule that matches whole words ignoring case, as most do: its alternatives between two word edges.
_WHOLE_WORDS = re.compile(r"(?s)\(\?(?:iu|ui)\)\(\?<!\[A-Za-z0-9(_?)\]\)\(\?:([^()]*)\)\(\?!\[A-Za-z0-9\1\]\)")
# The first word of an alternative, and a character that ends it.
_FIRST_WORD = re.compile(r"([A-Za-z0-9]+)((?:\\[^A-Za-z0-9_]|[ #/-])(?![*?{]))?")


def word_tests(pattern: str) -> tuple[list[str], list[str]]:
    """Which parts of ``spelled`` texts tell whether ``pattern`` matches.

    A text with one of the first list matches; any other text that matches has
    one of the second list, where '' means that nothing is required.
    """
    if re.fullmatch(r"\(\?!([A-Za-z0-9]+)\)\1", pattern):
        return [], []  # what must not follow follows: never a match
    found = _WHOLE_WORDS.fullmatch(pattern)
    # A bar within a class or after a backslash does not separate alternatives.
    if not found or re.search(r"\[[^\]]*\||\\\|", found[2]):
        return [], required_runs(pattern)
    edges = " " if found[1] else " _"  # what may stand beside a word
    decisive, required = [], []
    for alternative in found[2].split("|"):
        first = _FIRST_WORD.match(alternative)
        if not first:
            return [], required_runs(pattern)
        word, rest = first[1].lower(), alternative[len(first[1]):]
        if rest[:1] in ("*", "?", "{"):
            word = word[:-1]
        if not word:
            return [], required_runs(pattern)
        ends = edges if not rest else " _" if first[2] else [""]
        (required if rest else decisive).extend(f"{a}{word}{b}" for a in edges for b in ends)
    return decisive, required


# Alternatives without groups, between conditions on what stands beside them.
_ALTERNATIVES = re.compile(r"(?s)(?:\(\?[iu]+\))?(?:\(\?<?[=!][^()]*\))*(?:\(\?:([^()]*)\)|([^()]*?))(?:\(\?<?[=!][^()]*\))*")
# A character, escape or class, and whether it may be missing.
_UNIT = re.compile(r"(?s)(\[\^?\]?(?:\\.|[^\[\]\\])*\]|\\.|.)([*?]|\{[^}]*\})?")


def literal_parts(pattern: str) -> list[list[bytes]]:
    """For each alternative of ``pattern``, lower-case strings that a text must hold all of for it to match.

    One alternative that requires nothing if the pattern uses syntax that is not analysed.
    """
    found = _ALTERNATIVES.fullmatch(pattern)
    body = found and (found[1] if found[1] is not None else found[2])
    if not body or re.search(r"\[[^\]]*\||\\\||\\[^sSdDwWbB\W_]", body):
        return [[]]
    alternatives = []
    for alternative in body.split("|"):
        runs = [""]
        for unit, optional in _UNIT.findall(alternative):
            if unit == "[":
                return [[]]
            plain = unit[-1] if len(unit) == 1 or unit[0] == "\\" and not unit[1].isalnum() else ""
            if optional or not plain.isascii() or not plain or unit in (".", "^", "$", "+"):
                runs.append("")
            else:
                runs[-1] += plain.lower()
        alternatives.append([run.encode() for run in runs if run])
    return alternatives


# Letters, digits, marks and white space, which mean the same in every dialect of regular expressions.
_PLAIN_BODY = re.compile(r"(?:(?:[A-Za-z0-9 #/-]|\\[+.#/-]|\\s|\[\\s-\])\??|\|)*")


def plain_search(pattern: str) -> tuple[re.Pattern[bytes], bytes] | None:
    """``pattern`` for lower-case UTF-8 and the bytes that must not stand before it, if it is whole words of plain parts."""
    found = _WHOLE_WORDS.fullmatch(pattern)
    if not found or not _PLAIN_BODY.fullmatch(found[2]):
        return None
    edge = f"abcdefghijklmnopqrstuvwxyz0123456789{found[1]}"
    return re.compile(f"(?:{found[2].lower()})(?![{edge}])".encode()), edge.encode()


def _occurs(search: re.Pattern[bytes], edge: bytes, text: bytes) -> bool:
    """Whether ``search`` finds a match in ``text`` that none of ``edge`` precedes."""
    found = search.search(text)
    while found and found.start() and text[found.start() - 1] in edge:
        found = search.search(text, found.start() + 1)
    return found is not None


# The letters that regular expressions take for i, s and k when they ignore case, in UTF-8.
_SAME_LETTERS = [(other.encode(), letter) for other, letter in zip("\u0130\u017f\u0131\u212a", [b"i", b"s", b"i", b"k"])]
# Turns all bytes but letters, digits and _ into spaces.
_WORD_BYTES = bytes(b if b < 128 and (chr(b).isalnum() or b == 95) else 32 for b in range(256))
# Words whose patterns a task remembers at a time.
MAX_REMEMBERED_WORDS = 200_000


def _folded(text: Column) -> Column:
    """Lower-case ``text``, with the letters that regular expressions take for i, s and k when they ignore case."""
    return F.translate(F.lower(F.translate(text, "\u0130\u017f\u0131\u212a", "isik")), "\u0131", "i")


class _SettledByWord(dict):
    """For each word, the patterns of which it holds a decisive part, and those of which it holds a required one."""

    def __init__(self, patterns: list[str]):
        super().__init__()
        self.tests = [(p, *word_tests(p)) for p in patterns]
        self.parts = {p: literal_parts(p) for p in patterns}
        self.plain = {p: plain_search(p) for p in patterns}

    def __missing__(self, word: bytes) -> tuple[list[str], list[str]] | None:
        if len(self) >= MAX_REMEMBERED_WORDS:
            self.clear()
        edged = f" {word.decode()} "
        sure = [p for p, decisive, _ in self.tests if any(part in edged for part in decisive)]
        open_ = [p for p, _, required in self.tests if any(part and part in edged for part in required)]
        self[word] = found = (sure, open_) if sure or open_ else None
        return found

    def of(self, text: bytes) -> tuple[list[str], list[str]]:
        """The patterns that match ``text`` for certain, and others that may."""
        for other, letter in _SAME_LETTERS:
            text = text.replace(other, letter)
        text = text.lower()
        found = [f for word in set(text.translate(_WORD_BYTES).split()) if (f := self[word])]
        sure = {p for f in found for p in f[0]}
        left = [p for p in {p for f in found for p in f[1]} - sure
                if any(all(part in text for part in parts) for parts in self.parts[p])]
        sure.update([p for p in left if self.plain[p] and _occurs(*self.plain[p], text)])
        return list(sure), [p for p in left if not self.plain[p]]


def spelled(text: Column, patterns: Iterable[str]) -> Column:
    """What the words of ``text`` (runs of a-z, 0-9 and _, ignoring case) tell about ``patterns``.

    ``sure`` lists those that match for certain, ``open`` those that may match;
    a pattern in neither does not match, unless ``word_tests`` require nothing of it.
    """
    settled = _SettledByWord(sorted(set(patterns)))

    @F.pandas_udf("struct<sure:array<string>,open:array<string>>")
    def told(texts: pd.Series) -> pd.DataFrame:
        found = [(None, None) if text is None else settled.of(text) for text in texts]
        return pd.DataFrame(found, columns=["sure", "open"], dtype=object)

    return told(text.cast("binary"))


def matches(text: Column, pattern: str, words: Column | None = None) -> Column:
    """Whether ``pattern`` matches ``text``; ``words``, its ``spelled`` form, settles that for most texts at little cost."""
    decisive, required = word_tests(pattern) if words is not None else ([], [""])
    searched = text.rlike(pattern)
    if words is not None and "" not in required and (not required or plain_search(pattern)):
        return F.array_contains(words["sure"], pattern)
    if "" not in required:
        searched = F.array_contains(words["open"], pattern) & searched
    return F.array_contains(words["sure"], pattern) | searched if decisive else searched


def index_keys(pattern: Column) -> Column:
    """The index keys of a rule's pattern: the first characters of its required runs."""

    @F.pandas_udf("array<string>")
    def keys(patterns: pd.Series) -> pd.Series:
        return patterns.map(lambda p: sorted({run[:KEY_LENGTH] for run in required_runs(p)}))

    return keys(pattern)


def text_keys(text: Column) -> Column:
    """Every index key that a rule matching ``text`` can have."""
    runs = F.array_distinct(F.regexp_extract_all(_folded(text), F.lit("[a-z0-9]+"), 0))
    parts = F.transform(runs, lambda run: F.flatten(F.transform(
        F.sequence(F.lit(1), F.length(run)), lambda i: F.transform(
            F.sequence(F.lit(1), F.lit(KEY_LENGTH)), lambda n: F.substr(run, i, n)))))
    return F.array_distinct(F.concat(F.array(F.lit("")), F.flatten(parts)))


def best_rule(text: Column, rules: list[Rule], words: Column | None = None) -> Column:
    """``struct(rule_id, rule_name)`` of the lowest-id rule matching ``text``.

    NULL when no rule matches or the text is NULL.  The CASE chain stops at
    the first (lowest-id) match.  ``words`` is as in ``matches``.
    """
    expr = None
    for r in rules:
        if r.pattern is None:
            continue
        value = F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"), F.lit(r.name).alias("rule_name"))
        cond = matches(text, r.pattern, words)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return F.lit(None).cast("struct<rule_id:bigint,rule_name:string>")
    return expr


def tag_array(text: Column, rules: list[Rule], default: str = "unknown", words: Column | None = None) -> Column:
    """Names of all matching rules, sorted, or ``[default]`` when none match; ``words`` is as in ``matches``.

    The match array is referenced once (folded from ``[default]``), so every
    pattern runs once per text even where the optimizer inlines the column.
    """
    hits = [F.when(matches(text, r.pattern, words), F.lit(r.name)) for r in rules if r.pattern is not None]
    start = F.array(F.lit(default))
    if not hits:
        return start
    found = F.array_compact(F.array(*hits))
    empty = F.struct(F.lit(False).alias("seen"), F.array().cast("array<string>").alias("names"))
    merged = F.aggregate(
        found, empty,
        lambda acc, x: F.struct(F.lit(True).alias("seen"), F.array_union(acc["names"], F.array(x)).alias("names")),
        lambda acc: F.when(acc["seen"], F.array_sort(acc["names"])).otherwise(start),
    )
    return merged
