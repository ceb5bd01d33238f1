"""Find credentials in texts with regular expressions, using only SQL functions.

Each rule's expression says which three-letter sequences a match must contain.
From that follows a Boolean query over trigrams. The index is partitioned by
document: every row gets the posting of those trigrams that some rule asks for,
the queries intersect them, and only documents that pass are matched against
the expression. A rule without mandatory trigrams is matched everywhere.
"""

from __future__ import annotations

import re._constants as op
import re._parser as parser
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedloom.llm.tables import read


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# From the BEGIN line through the END line. Where that one is missing, over the
# key's own characters: words with a digit or sign, and the last line of letters.
PRIVATE_KEY = Rule(
    "private_key",
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"(?:(?!-----)[\s\S])*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:[\r\n]+(?:Proc-Type|DEK-Info): [^\r\n]*)*+"
    r"""(?:[ \t\r\n\\"',>]{0,8}[A-Za-z]*[0-9+/=][A-Za-z0-9+/=]*)*+"""
    r"""(?:[ \t]*[\r\n\\]+[A-Za-z]+(?![^\r\n\\"']))?)""",
)
MORE_RULES = (
    PRIVATE_KEY,
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES
# Other rules match parts of a key or of its BEGIN line, so keys are masked first.
MASKING_ORDER = (PRIVATE_KEY, *(rule for rule in RULES if rule is not PRIVATE_KEY))

Query = frozenset[frozenset[str]]  # any of these sets of trigrams, all of its members
ANYTHING: Query = frozenset([frozenset()])


def _simplest(query: set[frozenset[str]]) -> Query:
    """Without sets that contain another one."""
    return frozenset(x for x in query if not any(y < x for y in query))


def _both(a: Query, b: Query) -> Query:
    return _simplest({x | y for x in a for y in b})


def _of_strings(strings: set[str]) -> Query:
    return _simplest({frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings})


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every match of ``pattern`` contains."""

    def strings(node: tuple) -> set[str] | None:
        """All texts that a part of the expression matches, if they are few."""
        kind, value = node
        if kind is op.LITERAL:
            return {chr(value).lower()}
        if kind is op.IN and len(value) <= 4 and all(x[0] is op.LITERAL for x in value):
            return {chr(x[1]).lower() for x in value}
        if kind is op.BRANCH:
            found = [row(part) for part in value[1]]
            return None if None in found else set().union(*found)
        if kind is op.SUBPATTERN:
            return row(value[-1])
        if kind is op.MAX_REPEAT and value[:2] == (0, 1) and (some := row(value[2])) is not None:
            return {"", *some}
        return None

    def row(nodes) -> set[str] | None:
        out = {""}
        for node in nodes:
            some = strings(node)
            if some is None or len(out) * len(some) > 64:
                return None
            out = {a + b for a in out for b in some}
        return out

    query, run = ANYTHING, {""}
    for node in parser.parse(pattern):
        some = strings(node)
        if some is None or len(run) * len(some) > 64:
            query, run = _both(query, _of_strings(run)), {""}
        if some is not None:
            run = {a + b for a in run for b in some}
    return _both(query, _of_strings(run))


def postings(text: Column, rules: tuple[Rule, ...]) -> Column:
    """Which of the trigrams that ``rules`` ask for are in a text."""
    wanted = sorted({t for rule in rules for part in trigram_query(rule.pattern) for t in part})
    lower = F.lower(text)
    return F.array_compact(F.array(*[F.when(F.contains(lower, F.lit(t)), F.lit(t)) for t in wanted]))


def is_candidate(posted: Column, rule: Rule) -> Column:
    """Whether a document's postings satisfy the rule's query."""
    each = [[F.array_contains(posted, t) for t in sorted(part)] for part in trigram_query(rule.pattern)]
    return reduce(or_, [reduce(and_, part, F.lit(True)) for part in each])


def _running_sum(column: str, block: int = 256) -> Column:
    """Sums of all leading elements of an array column, block by block to stay
    fast on long arrays. An array is copied with each element added to it."""

    def within(x: Column) -> Column:
        last = lambda a: F.coalesce(F.try_element_at(a, F.lit(-1)), F.lit(0))
        return F.aggregate(x, F.array().cast("array<int>"), lambda a, v: F.concat(a, F.array(last(a) + v)))

    count = (F.greatest(F.lit(0), F.size(column) - 1) / block).cast("int")
    part = lambda i: F.slice(column, i * block + 1, F.lit(block))
    total = lambda x: F.aggregate(x, F.lit(0), lambda a, v: a + v)
    before = F.concat(F.array(F.lit(0)), within(F.transform(F.sequence(F.lit(0), count), lambda i: total(part(i)))))
    sums = F.transform(F.sequence(F.lit(0), count), lambda i: within(part(i)))
    return F.flatten(F.zip_with(sums, before, lambda x, b: F.transform(F.coalesce(x, F.array()), lambda v: v + b)))


def _matched(docs: DataFrame, text: str, rule: Rule) -> DataFrame:
    """Add the texts between the rule's matches, the matches, and their groups
    that must have a length. All are null for documents without a match."""
    hit = is_candidate(F.col("_posted"), rule) & F.col(text).rlike(rule.pattern)
    every = lambda group: F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group))
    return docs.withColumns(
        {
            "_between": F.when(hit, F.split(text, rule.pattern, -1)),
            "_found": F.when(hit, every(0)),
            "_value": F.when(hit, every(rule.group)),
        }
    )


NO_SPANS = "array<struct<start: int, end: int>>"


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add to ``docs`` (which needs text) one column per rule, ``spans_<kind>``:
    start and end of its matches in characters, the end exclusive, leftmost
    first and without overlap. Null and empty texts have none."""
    names = docs.columns
    found = docs.withColumn("_posted", postings(F.coalesce("text", F.lit("")), rules))
    for rule in rules:
        found = _matched(found, "text", rule)
        # Each match starts after all earlier matches and the texts between them.
        lengths = F.concat(F.array(F.lit(0)), F.transform("_found", F.length))
        found = found.withColumn("_steps", F.zip_with(F.transform("_between", F.length), lengths, lambda a, b: a + b))
        spans = F.zip_with(
            _running_sum("_steps"), "_found", lambda s, m: F.struct(s.alias("start"), (s + F.length(m)).alias("end"))
        )
        spans = F.array_compact(F.zip_with(spans, "_value", lambda s, v: F.when(F.length(v) >= rule.least, s)))
        names = [*names, f"spans_{rule.kind}"]
        found = found.withColumn(names[-1], F.coalesce(spans, F.array().cast(NO_SPANS))).select(*names, "_posted")
    return found.drop("_posted")


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = MASKING_ORDER, mask: str = "[SECRET]") -> DataFrame:
    """Replace every match in the text by ``mask``, rule after rule. Other
    texts, nulls included, stay as they are."""
    names = docs.columns
    masked = docs.withColumn("_posted", postings(F.coalesce("text", F.lit("")), rules))
    for rule in rules:
        masked = _matched(masked, "text", rule)
        kept = F.zip_with("_found", "_value", lambda m, v: F.when(F.length(v) >= rule.least, F.lit(mask)).otherwise(m))
        pieces = F.flatten(F.zip_with("_between", kept, lambda b, m: F.array(b, F.coalesce(m, F.lit("")))))
        masked = masked.withColumn("text", F.coalesce(F.array_join(pieces, ""), "text")).select(*names, "_posted")
    return masked.drop("_posted")


def _listed(rules: tuple[Rule, ...]) -> Column:
    """All spans as kind:start:end, by start and then by the order of the rules."""
    each = [
        F.transform(f"spans_{r.kind}", lambda s: F.struct(s.start.alias("s"), F.lit(i).alias("k"), F.concat_ws(":", F.lit(r.kind), s.start, s.end).alias("t")))
        for i, r in enumerate(rules)
    ]
    return F.array_join(F.transform(F.array_sort(F.concat(*each)), lambda x: x.t), ",")


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: matches per base rule, the SHA-256 of their
    spans, and the spans of all rules as text."""
    found = find_secrets(read(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[F.size(f"spans_{r.kind}").cast("long").alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(_listed(BASE_RULES), 256).alias("base_sha256"),
        _listed(RULES).alias("spans"),
    )
