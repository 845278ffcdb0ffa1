"""Small test corpora. All texts, including the garbled ones, are synthetic."""

import random

from tests.support.frames import create_df_from_tuples

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row",
    "count",
    "digest",
    "fingerprint",
    "spans",
    "removed",
    "n_words",
    "score",
    "fold",
    "features",
    "ids",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\twords  ",
    "Émile ÉMILE émile é İstanbul ΟΔΟΣ straße 😀😀 漢字 \x00 \x1c \x85 \xa0x  y 　z ﻿",
    "it's I'LL we've 'tis a'.b, 1,234.50 x.\ny\n\nz \n w\r\n v  u   <b> <|endoftext|>  <|startoftext|>. <|endoftext",
]


def generate_text(rng, n_words):
    syllables = [
        "ka",
        "lo",
        "mi",
        "ner",
        "tu",
        "sha",
        "é",
        "vo",
        "ri",
        "pan",
        "dü",
        "es",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(rng, 1).split()
    return " ".join(words)


def generate_edge_case_rows(long_words=20_000):
    """Generate (id, text) rows with duplicates, shared passages, repetition, a long text, and null and duplicate IDs."""
    rng = random.Random(0)
    original = generate_text(rng, 300)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, long_words)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        original,
        original,
        original.upper(),
        long_text,
        long_text[5000:9000],
    ]
    texts += [apply_random_edits(rng, original, rng.randint(1, 9)) for _ in range(30)]
    texts += [
        f"{generate_text(rng, rng.randint(0, 20))}\n{passage[rng.randint(0, 9) :]}  {generate_text(rng, 9)}"
        for _ in range(60)
    ]
    texts += [" ".join(passage.split()[5 : 5 + length]) for length in range(10, 16)]
    texts += [passage[20 : 20 + length] for length in range(40, 56)]
    texts += [
        "a" * 300,
        "a" * 70,
        "a " * 200,
        "a " * 14,
        "a b " * 90,
        "x a b " * 9,
        f"{generate_text(rng, 20)} " * 5,
    ]
    texts += [" ".join(rng.choices("ab", k=150)) for _ in range(12)]
    ids = rng.sample(range(-20, 1000), len(texts) - 2) + [-(2**63), 2**63 - 1]
    rows = list(zip(ids, texts))
    return [
        *rows,
        rows[14],
        rows[14],
        (ids[20], "A"),
        (ids[21], None),
        (None, original),
        (None, None),
    ]


def texts_of(rows):
    """Map each non-null document ID to its lexicographically greatest text as UTF-8 bytes, sorted by ID."""
    texts_by_id = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts_by_id[doc_id] = max(
                texts_by_id.get(doc_id, b""), (text or "").encode()
            )
    return dict(sorted(texts_by_id.items()))


def create_corpus_df(spark, rows):
    """Create a multi-partition DataFrame from `rows`, adding an all-null column and `CONFLICTING_COLUMNS`."""
    docs_df = create_df_from_tuples(
        spark, rows, "doc_id long, text string"
    ).repartition(3)
    return docs_df.selectExpr(
        "*",
        "string(NULL) AS lang",
        *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS),
    )
