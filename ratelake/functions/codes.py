"""Currency codes in one spelling."""

from __future__ import annotations

import sys
import unicodedata

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Ship this module's code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Separators, control and format characters.
INVISIBLE = ("Zs", "Zl", "Zp", "Cc", "Cf")
_UPPER = str.maketrans("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def one_spelling(code: str | None) -> str | None:
    """A code in its compatibility form (full-width letters become plain), without invisible
    characters, and with a to z in upper case. Null stays null."""
    if code is None:
        return None
    plain = unicodedata.normalize("NFKC", code)
    return "".join(c for c in plain if unicodedata.category(c) not in INVISIBLE).translate(_UPPER)


def unify_code(code: Column | str) -> Column:
    """:func:`one_spelling` of a column; each distinct code of a batch is looked at once."""

    @F.arrow_udf("string")
    def of(codes: pa.Array) -> pa.Array:
        each = codes.dictionary_encode()
        return pa.array([one_spelling(c) for c in each.dictionary.to_pylist()], pa.string()).take(each.indices)

    return of(code)
