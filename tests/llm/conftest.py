import os

import pytest

from partwise.llm.tables import ship_package


@pytest.fixture(scope="session", autouse=True)
def packaged(spark):
    ship_package(spark)


@pytest.fixture(scope="session")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def made_docs(spark):
    """Made-up texts with copies, near copies, shared passages, nulls, empties and a long text."""
    import random

    random.seed(4)
    words = ["".join(random.choices("abcdeo", k=random.randint(2, 6))) for _ in range(300)]
    text = lambda n: " ".join(random.choices(words, k=n))
    passage, base = text(30), text(80).split()
    rows = [text(random.randint(1, 60)) for _ in range(40)]
    rows += [rows[3], rows[3], None, "", "   \n", "One", "ONE", "é ü", passage, text(9) + " " + passage + "\n" + text(5), passage.upper() + " x", passage + passage]
    for _ in range(25):
        near = list(base)
        for _ in range(random.randint(1, 9)):
            near[random.randrange(len(near))] = random.choice(words)
        rows.append(" ".join(near))
    rows.append(" ".join([text(3000), passage, " ".join(base)]))
    random.shuffle(rows)
    # columns named like those the operators use themselves
    data = [(3 * i + 1, r, "x", i, None) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "doc_id long, text string, row string, bucket int, spans string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")
