"""Small document tables that the tests make up."""

import random

from pyspark.sql import SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark: SparkSession, rows: list[tuple]):
    """Rows of ``(doc_id, text)`` or ``(doc_id, text, source)`` as a documents table."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", None if r[1] is None else len(r[1])) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def prose(rng: random.Random, words: int, vocabulary: int = 3000) -> str:
    """Invented text: a line break every dozen words, a mark now and then."""
    out = []
    for i in range(words):
        out.append(f"w{rng.randrange(vocabulary)}" + ("." if i % 9 == 8 else ""))
    return "\n".join(" ".join(out[i:i + 12]) for i in range(0, len(out), 12))
