"""Secret scanning through a trigram inverted index.

Most texts hold no secret, so running every rule's regular expression over
every text wastes time. Each rule's pattern says which trigrams any match
must contain; a text without them cannot match. The index lists the texts of
each such trigram, the rules' Boolean queries intersect the lists, and only
the remaining candidates are searched. Rules without a mandatory trigram
(plain hexadecimal runs) search every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.llm.tables import stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule(
        "assign",
        r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        group=2,
        least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    # Shorter runs can't hide a longer one, so they need not be matched.
    Rule("hex", r"[0-9a-f]{32,}"),
    # Published formats of widely used services.
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def mandatory_trigrams(pattern: str, most: int = 64) -> list[frozenset[str]] | None:
    """The Boolean trigram query of a pattern: any set, all of its trigrams.

    Trigrams are in lower case. None if some way to match has no mandatory
    trigram. Parts of the pattern that would make more than ``most`` ways
    count as any text, so the trigrams before and after them still hold.
    """
    # A way to match is a list of literal runs; the last one is still open.
    def extend(ways: list[tuple[str, ...]], options: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
        return [(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in product(ways, options)]

    def ways_of(items) -> list[tuple[str, ...]]:
        ways = [("",)]
        for op, arg in items:
            name = str(op)
            if name == "LITERAL":
                options = [(chr(arg).lower(),)]
            elif name == "IN" and len(arg) <= 5 and all(str(o) == "LITERAL" for o, _ in arg):
                options = [(chr(c).lower(),) for _, c in arg]
            elif name == "SUBPATTERN":
                options = ways_of(arg[-1])
            elif name == "BRANCH":
                options = [w for branch in arg[1] for w in ways_of(branch)]
            elif name == "MAX_REPEAT" and arg[:2] == (0, 1):
                options = [("",), *ways_of(arg[2])]
            elif name == "MAX_REPEAT" and arg[0] >= 1:
                options = [(*w, "") for w in ways_of(arg[2])]
            else:
                options = [("", "")]
            longer = list(dict.fromkeys(extend(ways, options)))
            if len(longer) > most:
                longer = list(dict.fromkeys(extend(ways, [("", "")])))
            ways = longer
        return ways

    found = {
        frozenset(run[i : i + 3] for run in way for i in range(len(run) - 2))
        for way in ways_of(re._parser.parse(pattern))
    }
    # A set that holds all of another one finds nothing that the other doesn't.
    found = {clause for clause in found if not any(other < clause for other in found)}
    return None if frozenset() in found else sorted(found, key=sorted)


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The postings (trigram, doc_id) of the given lower-case trigrams."""
    text = docs.select("doc_id", F.lower("text").alias("t"))
    held = F.array_compact(F.array(*(F.when(F.contains("t", F.lit(g)), F.lit(g)) for g in trigrams)))
    return text.select("doc_id", F.explode(held).alias("trigram"))


def candidates(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """doc_id and the kinds whose Boolean query its postings satisfy."""
    rows = [
        (kind, n, trigram, len(clause))
        for kind, clauses in queries.items()
        for n, clause in enumerate(clauses)
        for trigram in sorted(clause)
    ]
    # As many rows as the rules have trigrams.
    clauses = F.broadcast(
        postings.sparkSession.createDataFrame(rows, "kind string, clause int, trigram string, needed int")
    )
    return (
        postings.distinct()
        .join(clauses, "trigram")
        .groupBy("doc_id", "kind", "clause", "needed")
        .count()
        .where("count = needed")
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def in_runs(items: Column, length: int = 256) -> Column:
    """An array as an array of short ones, so that lists that grow step by step stay short."""
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(length)))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.slice(items, i, length))


def running(runs: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The value before each run, where ``step`` gives it from the last one and a run."""
    return F.aggregate(
        runs,
        F.struct(start.alias("at"), F.array().cast("array<int>").alias("seen")),
        lambda a, run: F.struct(step(a["at"], run).alias("at"), F.array_append(a["seen"], a["at"]).alias("seen")),
        lambda a: a["seen"],
    )


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """(start, rank, kind, end) of the rule's matches, leftmost and not overlapping.

    The text between the matches and the matches themselves alternate, so
    their lengths add up to every position, in code points.
    """
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    matched = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    judged = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    passed = lambda m: m["gap"] + F.coalesce(m["match"], F.lit(0))

    def spans(run: Column, before: Column) -> Column:
        return F.aggregate(
            run,
            F.struct(before.alias("at"), F.array().cast(SPANS).alias("spans")),
            lambda a, m: F.struct(
                (a["at"] + passed(m)).alias("at"),
                F.when(
                    m["judged"] >= rule.least,
                    F.array_append(
                        a["spans"],
                        F.struct(
                            (a["at"] + m["gap"]).alias("start"),
                            F.lit(rank).alias("rank"),
                            F.lit(rule.kind).alias("kind"),
                            (a["at"] + m["gap"] + m["match"]).alias("end"),
                        ),
                    ),
                )
                .otherwise(a["spans"])
                .alias("spans"),
            ),
            lambda a: a["spans"],
        )

    # Each value that is used more than once is bound in a lambda, so that it is computed once.
    zipped = F.arrays_zip(between.alias("gap"), matched.alias("match"), judged.alias("judged"))
    runs = F.transform(F.array(zipped), lambda z: in_runs(z))
    total = lambda at, run: at + F.aggregate(run, F.lit(0), lambda n, m: n + passed(m))
    walked = F.transform(runs, lambda r: F.flatten(F.zip_with(r, running(r, F.lit(0), total), spans)))
    return F.when(text.rlike(rule.pattern), walked[0])


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``docs`` as ``row`` with the array ``spans`` of its secrets.

    A span has start, rank (the rule's place in ``rules``), kind and end, in
    code points with the end exclusive; spans come by start, then rank. Spans
    of different kinds may overlap. A NULL or empty text has none. Rows that
    share a doc_id are all searched if one of them is a candidate.
    """
    queries = {r.kind: mandatory_trigrams(r.pattern) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if q is not None}
    trigrams = sorted({g for q in indexed.values() for clause in q for g in clause})
    found = candidates(stored(trigram_index(docs, trigrams), "trigram-index"), indexed)
    d, c = docs.select(F.struct("*").alias("row")).alias("d"), found.alias("c")
    joined = d.join(c, F.col("d.row.doc_id").eqNullSafe(F.col("c.doc_id")), "left").select("row", "kinds")
    text = F.coalesce(F.col("row.text"), F.lit(""))
    none = F.array().cast(SPANS)
    parts = []
    for rank, rule in enumerate(rules):
        spans = rule_spans(text, rule, rank)
        if rule.kind in indexed:
            spans = F.when(F.array_contains("kinds", rule.kind), spans)
        parts.append(F.coalesce(spans, none))
    return joined.select("row", F.sort_array(F.concat(*parts)).alias("spans"))


def redacted(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``.

    Overlapping spans get one mark. n_chars, if there, follows the new text.
    """
    scanned = scan(docs, rules)
    text = F.col("row.text")
    ends = lambda at, run: F.greatest(at, F.array_max(F.transform(run, lambda s: s["end"])))

    def kept(run: Column, before: Column) -> Column:
        """What stays up to the end of a run: the text before each span that starts after all earlier ones end."""
        # The stretch of text is cut out once, as a position deep in a long text takes long to reach.
        stretch = F.array(F.substring(text, before + 1, ends(before, run) - before))
        return F.transform(
            stretch,
            lambda part: F.aggregate(
                run,
                F.struct(before.alias("end"), F.array().cast("array<string>").alias("kept")),
                lambda a, s: F.struct(
                    F.greatest(a["end"], s["end"]).alias("end"),
                    F.when(
                        s["start"] >= a["end"],
                        F.array_append(a["kept"], F.substring(part, a["end"] - before + 1, s["start"] - a["end"])),
                    )
                    .otherwise(a["kept"])
                    .alias("kept"),
                ),
                lambda a: a["kept"],
            ),
        )[0]

    last = F.substring(text, F.array_max(F.transform("spans", lambda s: s["end"])) + 1, F.length(text))
    pieces = F.transform(
        F.array(in_runs(F.col("spans"))), lambda r: F.flatten(F.zip_with(r, running(r, F.lit(0), ends), kept))
    )[0]
    kept = F.array_append(pieces, last)
    clean = scanned.select("row", F.when(F.size("spans") > 0, F.array_join(kept, mark)).otherwise(text).alias("clean"))
    changed = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("clean") == text, F.col("row.n_chars")).otherwise(
            F.length("clean").cast(docs.schema["n_chars"].dataType)
        )
    return clean.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))
