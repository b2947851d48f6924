"""Small corpora for the tests. All texts, secrets included, are made up."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row string, kind string"


def corpus(spark, texts, schema: str = SCHEMA):
    """Documents 0.. with the given texts; extra columns share names that operators use inside."""
    langs, sources = ["en", "de", None], ["a", None, "b", "\U0001f600"]
    rows = [
        (i, t, langs[i % 3], sources[i % 4], None if t is None else len(t), "x", None, "y") for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, schema)


ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "one",
    "a b c a b c a b c",
    "a a a a a",
    "x\x0by\x0cz\r\nw",
    "same line here\nother\nsame line here\n\n\nsame line here",
    "  non breaking   \U0001f600 emoji \U0001f600",
    "### $$$ 50% <b>bold</b> | a & b",
    "word " * 3000,
    " ".join(f"w{i % 700}" for i in range(5000)),
]
