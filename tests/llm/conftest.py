"""Small made-up documents with the odd rows that real tables hold."""

from __future__ import annotations

import random

import pandas as pd
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def made_up_rows() -> list[tuple]:
    draw = random.Random(3)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe", "ri") for b in ("ta", "so", "ne", "vi", "du")]
    prose = [" ".join(draw.choices(words, k=draw.randint(60, 160))) for _ in range(16)]
    passage = " ".join(draw.choices(words, k=70))
    texts = [*prose, prose[0], prose[0].replace(" ", "\n\t"), prose[1] + "\r\n ", prose[2].replace(words[3], "other", 1)]
    texts += [f"{prose[3]} {passage}", f"{passage}\n{prose[4]}", None, "", " \n\t", "one", "one two", "Und " * 120, "Und " * 70 + prose[5]]
    texts += ["\n".join(f"page {i} of the long report" for i in range(4)), "page 9 of the long report\n\nnew line here with words\n"]
    texts += ["x" * 40_000, " ".join(prose) * 3, "ÉTÉ déjà 漢字 😀 " * 30]
    rows = [(i * 3, t, "en", None if i % 7 == 0 else f"s{i % 4}", None if t is None else len(t), "extra") for i, t in enumerate(texts)]
    # An id that is missing, and a row that is there twice.
    return [*rows, (None, prose[6] + " tail", None, "s1", None, None), rows[1], rows[1]]


@pytest.fixture(scope="session")
def rows() -> pd.DataFrame:
    return pd.DataFrame(made_up_rows(), columns=["doc_id", "text", "lang", "source", "n_chars", "kept"]).astype({"doc_id": "Int64"})


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
