"""Quality measures against a plain count, and limits that follow their group."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from careflow.llm import quality
from careflow.llm.queries import quality_rules
from tests.llm.rows import ODD_TEXTS, corpus

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    found = WORD.findall(text or "")
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (
        len(found),
        sum(map(len, found)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
    )


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_measures_equal_a_plain_count(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in quality_rules(spark, sf001).collect():
        assert tuple(r[c] for c in COUNTS) == plain_counts(texts.pop(r.doc_id)), r.doc_id
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert not texts


def test_odd_rows(spark):
    docs = corpus(spark, ODD_TEXTS)
    found = {r.doc_id: tuple(r[c] for c in COUNTS) for r in quality.judge(docs).collect()}
    assert found == {i: plain_counts(t) for i, t in enumerate(ODD_TEXTS)}
    assert quality.judge(docs.limit(0)).count() == 0


def test_limits_follow_the_group(spark):
    """The same share of symbols is usual in one source and far out in another."""
    plain = " ".join(f"word{i}" for i in range(60))
    marked = " ".join(f"w{i}|" for i in range(60))
    rows = [(i, plain, "en", "prose") for i in range(200)] + [(1000 + i, marked, "en", "tables") for i in range(200)]
    rows.append((5000, marked, "en", "prose"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = [r.doc_id for r in quality.judge(docs).where("not kept").collect()]
    assert dropped == [5000]


def test_small_groups_keep_a_part_of_their_own_limits(spark):
    """A source with half of the rows for limits of its own lies halfway to its language."""
    plain = " ".join(f"word{i}" for i in range(60))
    marked = " ".join(f"w{i}|" for i in range(60))
    rows = [(i, plain, "en", "prose") for i in range(9000)] + [(10_000 + i, marked, "en", "tables") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = quality.judge(docs).where("source = 'tables'").select("symbol_share", "max_symbol_share").distinct().collect()
    (share, most), = found
    assert abs(most - share / 2) < 1e-9


def test_limits_equal_exact_quantiles(spark):
    """Small groups fit into their sketches, so the limits are those of the sorted values."""
    draw = random.Random(4)
    makers = {
        "symbol_share": lambda: 0.0,
        "dup_line_share": lambda: draw.choice([0.0] * 40 + [0.5]),
        "repeat_share": lambda: max(0.0, draw.gauss(-1, 1)),
        "word_length": lambda: draw.gauss(5, 1),
    }
    rows = [(lang, source, *(make() for make in makers.values())) for lang in ("en", None) for source in "ab" for _ in range(200)]
    df = spark.createDataFrame(rows, ["lang", "source", *makers])
    found = quality.limits(quality.group_sketches(df), spread=2.0).collect()
    assert len(found) == 4
    for r in found:
        for i, c in enumerate(makers, 2):
            values = sorted(row[i] for row in rows if row[:2] == (r.lang, r.source))
            at = lambda q: values[math.ceil(q * len(values)) - 1]
            for side, quantiles in (("max", (0.75, 0.95, 0.99)), ("min", (0.25, 0.05, 0.01))):
                usual = next((at(q) for q in quantiles if at(q) != at(0.5)), at(0.5))
                assert abs(r[f"{side}_{c}"] - (3 * usual - 2 * at(0.5))) < 1e-9, (side, c)
