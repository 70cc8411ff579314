"""Made-up texts for the corpus jobs: copies, shared passages and odd rows."""

import random

import pytest


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """Random words only; ids are out of order and some texts are null, empty, short or one long word."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["été", "Ünder", "x" * 300]
    passages = [" ".join(draw.choices(words, k=n)) for n in (8, 25, 60, 120)]
    rows: list[str | None] = [None, "", " \n ", "one", "a b c", "y" * 5000]
    for _ in range(150):
        parts = [" ".join(draw.choices(words, k=draw.randint(0, 80))) for _ in range(3)]
        rows.append(draw.choice([" ", "\n", "  "]).join([parts[0], draw.choice(passages), parts[1], draw.choice(["", *passages]), parts[2]]))
    rows += draw.sample(rows, 30) + [" ".join(["again"] * 90)] * 2
    return list(zip(draw.sample(range(10_000), len(rows)), rows))


@pytest.fixture(scope="session")
def documents(spark, texts):
    """With columns whose names the jobs use themselves."""
    return spark.createDataFrame([(i, t, "start", 7) for i, t in texts], "doc_id long, text string, anchor string, n_words int").repartition(5).cache()
