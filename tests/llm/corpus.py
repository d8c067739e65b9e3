"""Small test corpora and helpers. All texts are synthetic."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, sample_dir

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = "ba de ki lo mu na pe ri so tu vé zü".split()
# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = """fingerprint component_id score hits scanned judged scores extracted spans kept
    part ids content payload original size stays repeated target traits so_far a.b""".split()


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate deterministic multi-line text from random syllables."""
    rng, sentences = Random(seed), []
    while num_words > 0:
        length = min(num_words, rng.randint(5, 14))
        words = (
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        )
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= length
    return "".join(sentences).strip()


def edge_case_rows() -> Rows:
    """Return null, blank, tiny, non-ASCII and very long texts, and null, extreme and duplicate ids."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (904, "x"),
        (905, "ÄÖ \U0001f600 İi\x00nul 中文\u00a0字\u2003 \u0085 end\r\n" * 9),
        (906, generate_prose(906, 40_000)),
        (907, "a" * 30_000),
        (908, generate_prose(908)),
        (908, generate_prose(908)),
        (909, generate_prose(909)),
        (909, generate_prose(910)),
        (None, generate_prose(911)),
        (-(2**63), generate_prose(912)),
        (2**62, generate_prose(912)),
    ]


def documents(spark: SparkSession, rows: Rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, a null ``source`` and ``CLASHING_COLUMNS``."""
    docs_df = create_df(spark, "doc_id long, text string", *rows).repartition(
        partitions
    )
    return with_clashing_columns(
        docs_df.withColumn("source", F.lit(None).cast("string"))
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add ``CLASHING_COLUMNS`` to ``df``, using each column's name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def sample_rows(table_name: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(
        f"{sample_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_sorted_tuples(rows: DataFrame | list) -> list[tuple]:
    """Return rows as tuples, sorted by ``repr`` for a null-safe ordering."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)
