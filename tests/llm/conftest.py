import os
from pathlib import Path

import pytest

from ratelake.llm import byte_bpe

RANKS = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken"

# Made up for the tests: texts that are null, empty, blank, long, repeated or in many scripts.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "one",
    "one two\nthree  four \n",
    "Ünïcode ñandú 漢字かな 👩‍👩‍👧 \x00 end",
    "x" * 3000,
    "don't we'll  they're\t\ttabs  wide   ",
    "word " * 2000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with a null id, and columns named like the operators' own."""
    rows = [(i if i else None, t, "x", i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, __text string, n_tokens long")


@pytest.fixture(scope="session")
def small_leaves(spark):
    """The tokenizer with leaves of a few characters, so that short texts make deep trees."""
    return byte_bpe.load_bpe(spark, str(RANKS), leaf_chars=5)
