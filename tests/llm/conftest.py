import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, copy int, digest string, host string, kept string, rate string"


def sentence(rng, words):
    return " ".join("".join(rng.choice("abcdeilnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def texts():
    """Made-up texts with copies, near copies, shared passages and odd cases."""
    rng = random.Random(5)
    plain = [sentence(rng, rng.randint(1, 150)) for _ in range(40)]
    passage = sentence(rng, 70)
    shared = [f"{sentence(rng, 30)}\n{passage} {sentence(rng, 20)}" for _ in range(6)]
    odd = [None, "", " \t\n", "a", "A  b", "Ünï çode 🙂 中文", "x" * 900, "la la la " * 300, "\n".join(["same line here"] * 40), sentence(rng, 9000)]
    return plain + plain[:5] + [t.upper() for t in plain[:3]] + [t.replace(" ", "  \n", 2) for t in plain[3:6]] + shared + odd


@pytest.fixture(scope="session")
def docs(spark, texts):
    """A document per text, one row twice, null sources, and extra columns
    named like the operators' own."""
    rows = [(i, t, None, None if i % 9 == 0 else f"s{i % 3 % 2}", i, "r", 7, "d", "h", "k", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
