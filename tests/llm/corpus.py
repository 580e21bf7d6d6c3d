"""Test data and helpers for the corpus operators. All texts are synthetic."""

import random

from tokenizers import Tokenizer

from bellfield.sources.tables import table_from_rows

SYLLABLES = (
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "ha",
    "ké",
    "lu",
    "mo",
    "ñe",
    "pi",
    "ra",
    "so",
    "tü",
    "vi",
    "wa",
)
# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "size",
    "count",
    "key",
    "start",
    "version",
    "digest",
    "score",
    "copies",
    "document",
    "toxic",
    "a.b",
)


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(word + rng.choice([" "] * 8 + [". ", ",\n"]) for word in words)


def make_edge_case_texts() -> list[tuple[int, str | None]]:
    """Return ordinary texts plus nulls, blanks, duplicates, a very long text, a repeated row and an id collision."""
    texts = [generate_text(5 + 13 * seed % 170, seed) for seed in range(40)]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "one",
        "One  TWO",
        "one two",
        "É",
        "é",
        "\x00",
        "中文 🙂 текст",
    ]
    texts += [
        texts[7],
        texts[7],
        texts[7].upper(),
        texts[9] + " more",
        generate_text(30_000, 99),
    ]
    rows = list(enumerate(texts, -3))
    return [
        *rows,
        rows[20],
        (5, generate_text(60, 1000)),
        (2**62, texts[11]),
        (-(2**63), texts[11]),
    ]


def get_reference_token_ids(tokenizer_file: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def table(spark, rows, schema: str = "doc_id long, text string", partitions: int = 3):
    """Create a repartitioned DataFrame with extra columns whose names collide with the operators' own."""
    df = table_from_rows(spark, schema, rows).repartition(partitions)
    return df.selectExpr(
        "*",
        *(
            f"'clash' AS `{name}`"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect rows as tuples, sorted so that the order does not depend on partitioning."""
    return in_order(map(tuple, df.select(*columns or "*").collect()))


def in_order(rows) -> list[tuple]:
    return sorted(rows, key=repr)
