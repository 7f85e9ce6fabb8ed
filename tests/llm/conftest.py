"""Made-up documents with the odd rows that every operator has to take."""

from __future__ import annotations

import pytest

from tests import conftest as shared

spark = shared.spark

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PASSAGE = " ".join(f"shared{i} passage" for i in range(60))
LONG = " ".join(f"w{i % 977}x{i % 13}" for i in range(20_000))
TEXTS = [None, "", " \n\t ", "one", "Same text, twice.", "sAME text, twice.", "same text, twice.", LONG, LONG + " end",
         "a b c d e f g h i j k", "a b c d e a b c d e\na b c d e\n\na b c d e", "# * $ | & < > %\n- x\n- x",
         f"first {PASSAGE} ends here", f"second {PASSAGE} stops", "é" * 150, "ab" * 400, "Été über Äpfel ÀÉ",
         "The MIT License, mit license and CC BY-NC 4.0; GNU General Public License, version 3",
         "token = \"0123456789abcdef0123456789abcdef\" secret: abc AKIA" + "Q7" * 9, "secret=token=abcdefg apikey:'x1x2x3x4'"]
ODD = [(i, t, None if i % 5 == 0 else "en", [None, "a", "b", "hot", "hot"][i % 5], None if i % 7 == 0 else 1)
       for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="session")
def odd(spark):
    """Unique ids; some null texts, languages and sources."""
    return spark.createDataFrame(ODD, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def odder(spark, odd):
    """The same with repeated rows, null ids and columns whose names the operators also use."""
    more = spark.createDataFrame([ODD[5], ODD[5], (None, None, None, None, None), (None, "same text, twice.", "en", "a", 1)],
                                 SCHEMA)
    clash = {c: "n_chars" for c in ("size", "score", "kept", "copies", "key", "labels", "digest", "n_words", "part")}
    return odd.unionByName(more).selectExpr("*", *(f"{v} AS {k}" for k, v in clash.items()))


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
