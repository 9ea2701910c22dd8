"""Test data builders. All texts, names and numbers are synthetic."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": ("sk", "or", "va", "ik", "ett", "jø", "hal", "un"),
    "south": ("li", "mo", "za", "ño", "que", "ci", "ba", "ue"),
    "east": ("да", "ни", "ов", "ше", "кра", "ю", "ть", "ло"),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "part",
    "block",
    "score",
    "count",
    "start",
    "length",
    "ids",
    "key",
    "rank",
    "index",
    "a.b",
)


def generate_text(rng: Random, n_words: int, language: str = "north") -> str:
    """Generate random words of one to four syllables, with occasional periods and line breaks."""
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 10 + [". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_texts() -> list[str | None]:
    """Return null, blank, Unicode, duplicate, near-duplicate, overlapping, repetitive and very long texts."""
    rng = Random(1)
    passage = generate_text(rng, 40, "south")
    article = generate_text(rng, 400)
    return [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "x",
        "Two WORDS",
        "1234 !!! …",
        "nul\x00byte and no-break   space　 \n\n  ÀÉÎ İß ΟΔΟΣ é 🎬🎬 中文 <|endoftext|> it's  done ",
        article,
        article,
        article.replace("sk", "SK", 3),
        article[:900] + " changed " + article[900:],
        f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}",
        f"{passage}\n{generate_text(rng, 20, 'east')}\n{passage}",
        passage[:49],
        "a" * 3_000,
        "ab " * 700 + "a" * 60,
        generate_text(rng, 25_000, "east") + passage,
    ]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns that collide with the operators' internal names."""
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def collect_by_id(df: DataFrame) -> dict[int, tuple]:
    """Collect a dict mapping the first column, which must be unique, to each row's remaining values."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}
