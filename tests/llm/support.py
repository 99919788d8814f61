"""Helpers for building small test corpora. All text, people, numbers and credentials in these tests are synthetic."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa an en in or".split()
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    " lead and trail ",
    "no\xa0break space\x1c\x85stays",
    "Ünï Çödé 日本語のテキスト 🙂🙂 İK ▁marker▁",
    "nul\x00inside <s> <0x41> \\n",
    "same line\nsame line\n\n \nsame line\r\nsame line",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word(rng: Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))


def generate_prose(rng: Random, n_words: int) -> str:
    """Generate random sentences totalling about ``n_words`` words."""
    sentences = []
    while n_words > 0:
        sentence_length = min(n_words, rng.randint(5, 15))
        sentences.append(
            " ".join(word(rng) for _ in range(sentence_length)).capitalize() + "."
        )
        n_words -= sentence_length
    return " ".join(sentences)


def generate_junk(rng: Random, n_words: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = generate_prose(rng, n_words).split()
    return rng.choice(
        [
            " | ".join(words),
            " ".join(token + rng.choice(["###", "$$$", "***"]) for token in words),
            " ".join(words).upper(),
            " ".join(token for token in words[: n_words // 3] for _ in range(3)),
        ]
    )


def documents(spark: SparkSession, rows: list, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame. Each row is a text (its index is the id) or a ``(doc_id, text[, source])`` tuple."""
    records = []
    for index, row in enumerate(rows):
        doc_id, text, source, *_ = (
            (*row, "web") if isinstance(row, tuple) else (index, row, "web")
        )
        records.append(
            {
                "doc_id": doc_id,
                "text": text,
                "lang": "en",
                "source": source,
                "n_chars": len(text or ""),
            }
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, _DOCUMENT_SCHEMA)
    ).repartition(partitions)


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    records = df.toArrow().to_pylist()
    records_by_id = {record["doc_id"]: record for record in records}
    assert len(records_by_id) == len(records)
    return records_by_id


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [record[name] for _, record in sorted(collect_by_id(df).items())]
