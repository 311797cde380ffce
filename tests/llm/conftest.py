import os

import pytest


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts(spark):
    """Made-up documents: natural ones, copies, odd characters, very short and long ones, null and empty ones."""
    base = "The cat sat on the mat, and it was fine. Then the dog came to the house with a ball.\n"
    rows = [(1, base * 3), (2, base * 3), (3, base + "One more line of it here."), (4, None), (5, ""), (6, " \n\t "),
            (7, "word"), (8, "a\x1cb  c d　e <|endoftext|> </s> ▁ é́ \U0001f44d"),
            (9, " ".join(f"w{i % 977}" for i in range(9000))), (9, " ".join(f"w{i % 977}" for i in range(9000))),
            (10, "###$$$ !!! " * 80)]
    return spark.createDataFrame([(i, t, "en", "clash", 0) for i, t in rows],
                                 "doc_id long, text string, lang string, score string, n_tokens int")
