import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

#: Made-up documents: nulls, blanks, repeated ids and texts, a long text, and columns named like results.
ODD = [
    (1, "Alpha beta gamma delta", "a"), (2, "Alpha beta gamma delta", "a"), (2, "Alpha beta gamma delta", "a"),
    (None, "Alpha beta gamma delta", None), (None, None, None), (5, "", "b"), (6, " \n\t ", "b"), (7, None, "b"),
    (8, "Die Straße, été <|endoftext|> don't H̱ a b " + "x1 y2. " * 6000, "c"), (9, "shouting AND more", "c"),
]


@pytest.fixture(scope="session")
def odd(spark):
    rows = [(i, t, s, "en", True, "kept", 3) for i, t, s in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, kept boolean, shard string, placed int")


@pytest.fixture(scope="session")
def none(odd):
    return odd.limit(0)
