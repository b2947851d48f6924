"""Toxicity scores from many weak voters.

Voters are word stems and patterns. Stems come from a short lexicon and from
the labelled rows themselves: the stems that toxic documents use far more
often. A generative label model estimates how often each voter speaks in
toxic and in clean documents and which voters repeat each other. Its
posteriors are the labels on which a linear classifier learns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.arrow_words import letter_words, small_slices
from careflow.llm.tables import words

# Insults that vote even where no labelled row holds them.
LEXICON = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

# Signs of an angry text: shouted words in a row, and runs of marks.
PATTERNS = (r"\b[A-Z]{4,}\s+[A-Z]{4,}\s+[A-Z]{4,}\b", r"[!?]{3,}", r"(?i)\byou(?:'re|\s+are)\s+(?:an?|so|such)\b")

# Letters at a word's start that make a stem, besides the whole word.
STEMS = (3, 4, 5, 6, 7, 8)


@dataclass
class ToxicityModel:
    stems: list[str] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(PATTERNS)))
    bias: float = -4.0


def votes(stems: list[str], texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, voter) of every vote, each once. Patterns come after the stems."""
    distinct, numbers, offsets = letter_words(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(offsets))
    pairs = []
    known = pa.array(stems, pa.string())
    for form in (distinct, *(pc.utf8_slice_codeunits(distinct, 0, n) for n in STEMS)):
        voter = pc.fill_null(pc.index_in(form, known), -1).to_numpy(zero_copy_only=False)[numbers]
        pairs.append(text_of[voter >= 0] * (len(stems) + len(PATTERNS)) + voter[voter >= 0])
    for i, pattern in enumerate(PATTERNS):
        found = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, pattern), False))
        pairs.append(found * (len(stems) + len(PATTERNS)) + len(stems) + i)
    both = np.unique(np.concatenate(pairs))
    return np.divmod(both, len(stems) + len(PATTERNS))


def beyond_chance(toxic_hits: float, clean_hits: float, base: float, least: float = 12.0) -> float:
    """Log-likelihood gain of a stem's toxic share over the base rate; 0 below ``least``.

    Among hundreds of thousands of stems some look toxic by luck, so the gain
    must exceed the log of their number.
    """
    rate = (toxic_hits + 0.1) / (toxic_hits + clean_hits + 0.2)
    if rate <= max(0.6, base):
        return 0.0
    gain = toxic_hits * np.log(rate / base) + clean_hits * np.log((1 - rate) / (1 - base))
    return float(gain) if gain > least else 0.0


def pick_voters(rows: list[tuple[int, list[int]]], stems: list[str], always: int, most: int) -> list[int]:
    """The stems whose votes speak for toxicity, as places in ``stems``.

    ``rows`` has (toxic, votes). The first ``always`` stems are kept in any
    case. Of stems that begin one another the clearest is taken, and others
    only for what it misses. Stems that always come in a crowd belong to a
    passage that was copied together with an insult, and are left out.
    """
    hits: list[tuple[set[int], set[int]]] = [(set(), set()) for _ in stems]
    for i, (toxic, cast) in enumerate(rows):
        for v in cast:
            if v < len(stems):
                hits[v][toxic].add(i)
    base = sum(toxic for toxic, _ in rows) / len(rows)
    gain = [beyond_chance(len(h[1]), len(h[0]), base) for h in hits]
    found = sorted((v for v in range(always, len(stems)) if gain[v]), key=lambda v: (-gain[v], v))
    held = np.zeros((len(found), len(rows)), np.float32)
    for i, v in enumerate(found):
        held[i, list(hits[v][1])] = 1
    size, both = held.sum(axis=1), held @ held.T
    alike = both > 0.7 * (size[:, None] + size - both)
    taken = list(range(always))
    for i, v in enumerate(found):
        if len({stems[found[j]][:3] for j in np.flatnonzero(alike[i])}) > 2:
            continue
        kin = [hits[w] for w in taken if stems[w].startswith(stems[v]) or stems[v].startswith(stems[w])]
        toxic, clean = (hits[v][k].difference(*(h[k] for h in kin)) for k in (1, 0))
        if len(taken) < most and beyond_chance(len(toxic), len(clean), base):
            taken.append(v)
    return taken


def label_model(cast: np.ndarray, toxic: np.ndarray, trusted: int = 0, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Posterior probabilities from votes and labels: of each document, and of one with only the n-th vote.

    ``cast`` is documents by voters (0 or 1). Expectation maximisation starts
    from the given labels and estimates how often each voter speaks per class.
    The labels keep four fifths of the weight in these estimates: most toxic
    documents have a single vote, and from agreement alone a voter that speaks
    at random would pass for a good one. Voters that speak together beyond what the class explains are
    correlated; where several of them speak they share one voice. A voter's silence says
    nothing, since an insult in one language can't be expected in another;
    only the silence of all is a vote of its own. The first ``trusted`` voters
    start with half a toxic document to their credit, others with nothing.
    """
    credit = np.where(np.arange(cast.shape[1] + 1) < trusted, 0.5, 0.0)
    cast = np.column_stack([cast, cast.sum(axis=1) == 0]).astype(np.float64)
    belief = toxic.astype(np.float64)
    for _ in range(rounds):
        prior = np.clip(belief.mean(), 1e-3, 1 - 1e-3)
        usual = cast.mean(axis=0)
        anchored = 0.8 * toxic + 0.2 * belief
        rates = [(b @ cast + c + usual) / (b.sum() + 1) for b, c in ((anchored, credit), (1 - anchored, 0.0))]
        expected = np.outer(belief, rates[0]) + np.outer(1 - belief, rates[1])
        rest = cast - expected
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        together = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(together, 1)
        voice = cast / np.maximum(cast @ (together > 0.7), 1)
        r1, r0 = (np.clip(r, 1e-5, 1 - 1e-5) for r in rates)
        odds = np.log(prior / (1 - prior)) + voice @ np.log(r1 / r0)
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    alone = np.log(prior / (1 - prior)) + np.log(r1 / r0)[:-1]
    return belief, 1 / (1 + np.exp(-np.clip(alone, -30, 30)))


def fit_linear(cast: np.ndarray, belief: np.ndarray, ridge: float = 0.02, rounds: int = 100) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps: (weights, bias)."""
    # Most documents have no votes, and equal rows count together.
    kinds, kind_of, n = np.unique(cast, axis=0, return_inverse=True, return_counts=True)
    toxic = np.bincount(kind_of.ravel(), belief)
    x = np.column_stack([kinds, np.ones(len(kinds))])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - n * p) - ridge * weights
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 2 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-4:
            break
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, most_toxic: int = 5000, most_clean: int = 15000, most_stems: int = 256) -> ToxicityModel:
    """Learns from labelled documents; ``labels`` has doc_id and toxic (0 or 1, others are ignored).

    Uses a sample of bounded size: up to ``most_toxic`` and ``most_clean``
    rows of ``labels``, picked by a hash of the id. Without a toxic or a
    clean row the model gives every document the same low score.
    """
    order = F.xxhash64("doc_id")
    part = lambda value, most: labels.where(F.col("toxic") == value).select("doc_id", "toxic").orderBy(order, "doc_id").limit(most)
    # Bounded by the two limits.
    sample = F.broadcast(part(1, most_toxic).union(part(0, most_clean)).distinct())
    texts = docs.select("doc_id", "text").join(sample, "doc_id").where("text is not null")
    bare = F.transform(words(F.lower("text")), lambda w: F.regexp_replace(w, r"^[\p{Punct}\d]+|[\p{Punct}\d]+$", ""))
    # Counting words first leaves few rows to spread over their stems.
    counted = (
        texts.select("toxic", F.explode(F.array_distinct(bare)).alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    )
    forms = F.array_distinct(F.array("word", *(F.left("word", F.lit(n)) for n in STEMS)))
    stems = (
        counted.select("t", "c", F.explode(forms).alias("stem"))
        .groupBy("stem")
        .agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
        .where("t >= 4 and t > c and stem <> ''")
        .orderBy(F.desc(F.col("t") - F.col("c")), "stem")
        .limit(20 * most_stems)
    )
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return ToxicityModel()
    chosen = list(dict.fromkeys([*LEXICON, *(r["stem"] for r in stems.collect())]))

    def cast_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in small_slices(batch, "text"):
                text, voter = votes(chosen, piece["text"])
                ends = np.searchsorted(text, np.arange(len(piece) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(voter, pa.int32()))
                yield pa.RecordBatch.from_arrays([piece["toxic"].cast(pa.int32()), lists], ["toxic", "votes"])

    rows = texts.mapInArrow(cast_votes, "toxic int, votes array<int>").orderBy("toxic", "votes").collect()
    rows = [(r.toxic, r.votes) for r in rows]
    taken = pick_voters(rows, chosen, len(LEXICON), most_stems)
    column = {v: i for i, v in enumerate([*taken, *range(len(chosen), len(chosen) + len(PATTERNS))])}
    cast = np.zeros((len(rows), len(column)))
    for i, (_, voters) in enumerate(rows):
        cast[i, [column[v] for v in voters if v in column]] = 1
    belief, alone = label_model(cast, np.array([toxic for toxic, _ in rows]), len(LEXICON))
    # Insults tend to come together; a few documents with one vote each teach
    # the classifier what that vote is worth by itself.
    single = np.repeat(np.eye(len(column)), 3, axis=0)
    weights = fit_linear(np.vstack([cast, single]), np.concatenate([belief, np.repeat(alone, 3)]))
    return ToxicityModel([chosen[v] for v in taken], *weights)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, the probability that the document is toxic. NULL and empty texts have no votes."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for piece in small_slices(batch, "text"):
                text, voter = votes(model.stems, piece["text"])
                odds = model.bias + np.bincount(text, model.weights[voter], len(piece))
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))], ["doc_id", "score"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, score double")
