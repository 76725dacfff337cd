"""Fill-in-the-middle training texts: the middle of a document moves to its end, between marks.

A document is cut into lines, each with its line end. The regex library matches
the whole text once as a repeated line and keeps every repetition, so one match
gives the number of lines and both cuts. Only these three numbers leave the
Python workers; Spark puts the parts together.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: A line with its end, or the last one without. Possessive, so no way back is kept for long texts.
LINES = regex.compile(r"([^\n]*+\n|[^\n]++)*+")


def draws(seed: int, key: Column) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second")]))
def line_cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The number of lines, and the code points before the two cuts that the draws choose."""
    for texts, one, other in batches:
        rows = []
        for text, a, b in zip(texts, one.to_pylist(), other.to_pylist(), strict=True):
            ends = LINES.fullmatch(text.as_py()).ends(1)
            n = len(ends)
            low, high = sorted((a % (n + 1), b % (n + 1)))
            rows.append({"n": n, "first": ends[low - 1] if low else 0, "second": ends[high - 1] if high else 0})
        yield pa.array(rows, pa.struct([("n", pa.int64()), ("first", pa.int64()), ("second", pa.int64())]))


def fill_in_middle(docs: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50) -> DataFrame:
    """The documents with ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``share`` percent of the texts are rearranged, ``suffix_first`` percent of
    those with the suffix first. A text that is null, empty or holds one of the
    marks stays as it is (``plain``), with null for the two lengths; null becomes
    empty. What happens to a document depends on its ``doc_id`` and text alone, so
    repeated rows and reruns agree; rows without an id share one draw. Columns of
    the five names are replaced, all others are kept.
    """
    where, to, whether, how = draws(seed, docs["doc_id"])
    text = F.coalesce(docs["text"], F.lit(""))
    cuts = F.col("_cuts")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (whether % 100 >= share), PLAIN)
        .when(how % 100 < suffix_first, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    rearranged = F.col("form") != PLAIN
    prefix = F.substring(text, F.lit(1), cuts["first"].cast("int"))
    middle = F.substring(text, (cuts["first"] + 1).cast("int"), (cuts["second"] - cuts["first"]).cast("int"))
    suffix = F.substring(text, (cuts["second"] + 1).cast("int"), F.length(text))
    own = [c for c in docs.columns if c.lower() not in ("n", "form", "prefix_chars", "middle_chars", "output")]
    return docs.select(*own, line_cuts(text, where, to).alias("_cuts"), form.alias("form")).select(
        *own,
        cuts["n"].alias("n"),
        "form",
        F.when(rearranged, cuts["first"]).alias("prefix_chars"),
        F.when(rearranged, cuts["second"] - cuts["first"]).alias("middle_chars"),
        F.when(F.col("form") == PREFIX_FIRST, F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == SUFFIX_FIRST, F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(text)
        .alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The document's text, from the rearranged one and its form alone."""

    def between(start: str, end: str | None) -> Column:
        rest = F.substring_index(output, start, -1)
        return rest if end is None else F.substring_index(rest, end, 1)

    return (
        F.when(form == PREFIX_FIRST, F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE)))
        .when(form == SUFFIX_FIRST, F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX)))
        .otherwise(output)
    )
