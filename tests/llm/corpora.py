"""Small synthetic test corpora, as lists of ``(doc_id, text)`` tuples."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASHING_COLUMNS = (
    "row words span leaks line cleaned document block id_key text_key copy size position _salt "
    "Score n_words n_lines licenses token_ids decoded dotted.name"
).split()


def random_words(rng: random.Random, length: int, vocabulary: int = 3000) -> list[str]:
    return [f"{rng.choice('wWé')}{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randint(0, len(words))
        words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 2))
    return words


def edge_case_corpus() -> list[tuple[int | None, str | None]]:
    """Build a corpus of duplicates, near-duplicates, shared passages and edge-case texts and IDs."""
    rng = random.Random(7)
    passage = random_words(rng, 60)
    phrase = random_words(rng, 16)
    base_words = random_words(rng, 120)
    footer = "Subscribe to our Newsletter"
    word_lists = [
        *(random_words(rng, length) for length in (1, 2, 4, 5, 6, 34, 35, 36, 200)),
        *(
            random_words(rng, length) + passage + random_words(rng, 25 - length)
            for length in range(0, 30, 5)
        ),
        *(random_words(rng, 30) + phrase + random_words(rng, 30) for _ in range(40)),
        *(apply_random_edits(rng, base_words, rng.randrange(6)) for _ in range(40)),
        *(passage[:length] for length in (3, 3, 4, 8, 9, 34, 35)),
        random_words(rng, 40) * 3,
        ["again"] * 36,
        ["to", "fro"] * 400,
        random_words(rng, 20_000) + passage,
    ]
    texts = [" ".join(words) for words in word_lists] + [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "\n\n",
        "x" * 100,
        "y" * 101,
        "z" * 3000,
        "\t".join(passage).upper(),
        " \n ".join(passage),
        f"ÉCOLE ÉTÉ ÉTÉ\n{footer}\nshort\n123456789\n{footer}\n",
        f"École ÉtÉ ÉtÉ\r\n  {footer.upper()}\x0b\nshort\n123456789\n日本語の行です、九字",
        f"école été été\n日本語の行です、九字\n{footer}\x00\nno break\x1cspace 🙂 ▁marker",
    ]
    ids = rng.sample(range(-5, 1000), len(texts))
    rows = list(zip(ids, texts))
    duplicate_text = " ".join(random_words(rng, 50))
    return [
        *rows,
        (2000, duplicate_text),
        (2000, duplicate_text),
        (2001, " ".join(random_words(rng, 50))),
        (2001, " ".join(random_words(rng, 50))),
        (None, " ".join(passage)),
        (None, footer),
        (None, None),
    ]


def documents(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame in row order, adding columns that collide with operator column names."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_cols = (F.lit("extra").alias(name) for name in CLASHING_COLUMNS)
    return (
        spark.createDataFrame(table).coalesce(num_partitions).select("*", *extra_cols)
    )


def sort_by_repr(rows) -> list:
    return sorted(rows, key=repr)


def found(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as row tuples, sorted with :func:`sort_by_repr`."""
    table = df.selectExpr(*columns).toArrow()
    return sort_by_repr(zip(*(column.to_pylist() for column in table.columns)))
