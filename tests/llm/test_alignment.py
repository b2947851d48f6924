"""Groups, links and counts of two tokenizations equal those found token by token."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from careflow.llm import alignment
from tests.llm.rows import ODD_TEXTS, corpus

MARKS = [" ", "  ", "\n", "\t", " ", "é", "'s", "word", "Wörter", "12", "<|endoftext|>", "<s>", "<unk>", "<0x41>", "▁", "\U0001f600", "\x00", "."]


def token_by_token(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = {chr(c): b for b, c in enumerate(alignment._byte_letters())}
    found = []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False)
        a = [(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
        b = [
            (i, bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
            for i in second.encode(text or "")
        ]
        if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
            a, b = [], []
        spans = []
        for side in (a, b):
            at, ends = 0, []
            for i, t in side:
                ends.append((i, at, at := at + len(t)))
            spans.append(ends)
        cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = [
            "|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in spans)
            for start, end in zip([0, *cuts], cuts)
        ]
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        found.append((len(a), len(b), groups, links))
    counts = Counter(pair for *_, links in found for pair in links)
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [
        (
            n_a, n_b, len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
            sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links),
        )
        for n_a, n_b, groups, links in found
    ]


@pytest.mark.parametrize("common", [1, 50, 500_000])
def test_equals_token_by_token(spark, common):
    """Whichever pairs are sent to all tasks, the counts are the same."""
    draw = random.Random(3)
    texts = [t if t is None or len(t) < 3000 else t[:3000] for t in ODD_TEXTS]
    texts += ["".join(draw.choices(MARKS, k=draw.randint(1, 30))) for _ in range(300)]
    rows = alignment.aligned(corpus(spark, texts), *alignment.installed_definitions(), common=common).collect()
    assert len(rows) == len(texts)
    expected = token_by_token(texts)
    for r in rows:
        got = (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum)
        assert got == expected[r.doc_id], texts[r.doc_id]


def test_repeated_rows_and_empty_tables(spark):
    docs = corpus(spark, ["same text", None])
    rows = alignment.aligned(docs.union(docs), *alignment.installed_definitions()).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_links, r.count_sum) for r in rows] == [(0, 2, 4), (0, 2, 4), (1, 0, 0), (1, 0, 0)]
    assert alignment.aligned(docs.limit(0), *alignment.installed_definitions()).count() == 0
