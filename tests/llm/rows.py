"""Small invented tables for the tests, odd rows among them."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string, size long, id long, shard string, block string, target string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(("ka", "lo", "mi", "ter", "us", "ven", "do", "é")) for _ in range(pick.randint(1, 4))) for _ in range(words))


def texts() -> list[tuple[int | None, str | None, str | None]]:
    """Documents with copies, shared passages, NULLs, empty and very long texts, repeated rows."""
    shared = prose(99, 25)
    rows = [(k, prose(k, 20 + 3 * k), f"s{k % 3}") for k in range(30)]
    rows += [(40 + k, prose(3, 29), "s0") for k in range(6)]
    rows += [(50 + k, f"{prose(60 + k, 9)} {shared}\n{prose(80 + k, 9)}", None) for k in range(5)]
    rows += [(60, None, "s1"), (61, "", None), (62, "  \n\t", "s2"), (63, prose(7, 30_000), "s1"), (64, "One", "é"), (65, "a\0b \0", "")]
    rows += [(66, "ABC def " * 40, "s0"), (66, "ABC def " * 40, "s0"), (67, "abc DEF " * 39 + "abc dex", "s0")]
    return rows


def documents(spark: SparkSession, rows: list | None = None) -> DataFrame:
    """The texts as a table whose other columns have names that operators use themselves."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(*r, 1, None, "x", None, "y") for r in rows], SCHEMA).repartition(3)
