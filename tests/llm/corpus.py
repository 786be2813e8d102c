"""Small corpora of edge-case rows. All text is synthetic test data."""

import re
from collections import Counter
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from factwatch.sources.workspace import materialize
from tests.tables import make_df

Rows = list[tuple[int | None, str | None]]

# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "variant row key count size start end anchor digest token root set_id shared kept removed"
    " n_words N_TOKENS token_ids secrets failed_bits contaminated is_training copies a.b"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 400) -> str:
    rng = Random(seed)
    letters = "abcdeéfghiklmnoprstuß"
    words = [
        "".join(Random(n).choices(letters, k=2 + n % 7)) for n in range(vocabulary)
    ]
    return " ".join(rng.choices(words, k=n_words)).capitalize() + "."


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> Rows:
    """Return exact and near duplicates, shared passages, runs, Unicode, nulls and duplicate ids."""
    base = generate_text(1, 160)
    passage = generate_text(2, 70)
    texts = [
        base,
        None,
        "",
        " \t\n\r\x0b\x0c",
        "one",
        "ONE",
        "two words",
        base,
        base.upper(),
        base.replace(" ", " \n"),
        *(apply_random_edits(base, seed, 1 + seed % 5) for seed in range(8)),
        *(
            f"{generate_text(10 + n, 7 * n + 1)} {passage} {generate_text(20 + n, 40 - 7 * n)}"
            for n in range(5)
        ),
        f"{generate_text(3, 60)}\n{generate_text(3, 60)}",
        f"x {generate_text(3, 60)}\n\n{generate_text(3, 60)}",
        "ha " * 130,
        "ho " + "ha " * 55,
        "tic tac " * 70,
        "tac " + "tic tac " * 26,
        "a" * 700,
        "b" + "a" * 100,
        "naïve İß 日本語 текст 🙂 nul\x00 \x1c\x85 it's we'll 12 345!? <|endoftext|>  ",
        generate_text(4, 12_000),
    ]
    rows = [(3 * index - 4, text) for index, text in enumerate(texts)]
    duplicate_row = (2**62, generate_text(5, 80))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (duplicate_row[0], f"{passage} again"),
        (None, base),
        (None, None),
    ]


def make_documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Materialize the rows across several files, adding a null column for each conflicting name."""
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
    )
    extra_columns = (
        lit(None).cast("string").alias(name) for name in CONFLICTING_COLUMNS
    )
    return materialize(docs.select("*", *extra_columns).repartition(3), "documents")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))
