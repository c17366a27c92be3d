"""Documents rearranged for learning to fill in a missing middle.

A text is cut into units, runs of ASCII letters and single other characters, and split into prefix,
middle and suffix at two unit borders. All texts of an Arrow batch go through the same few
steps: units as a list array, flattened with the row each comes from, numbered, filtered by part
and joined again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.llm.tables import clear_names, read, spare_name
from pagewise.llm.text import blocks

#: Marks before each part of a rearranged text. Texts that hold one stay plain, so that a reader can tell the parts apart.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 documents, how many are rearranged; and of 100 rearranged ones, how many have their suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
PARTS = ("prefix", "middle", "suffix")

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True


def units(data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """The units of each text of a block."""
    starts = (data & 0xC0) != 0x80
    letters = _LETTERS[data]
    starts[1:] &= ~(letters[1:] & letters[:-1])
    starts[offsets[:-1][offsets[:-1] < len(data)]] = True
    places = np.flatnonzero(starts)
    values = pa.StringArray.from_buffers(len(places), pa.py_buffer(np.append(places, len(data)).astype(np.int32)), pa.py_buffer(data))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(places, offsets), pa.int32()), values)


def split_units(lists: pa.ListArray, first: pa.Array, second: pa.Array) -> tuple[pa.Array, list[pa.Array]]:
    """The number of units of each row, and its text before, between and after two unit borders.

    The borders are the remainders of ``first`` and ``second`` by one more than the number of units.
    """
    count = pc.list_value_length(lists)
    borders = [pc.subtract(x, pc.multiply(pc.divide(x, pc.add(count, 1)), pc.add(count, 1))) for x in (first, second)]
    low, high = pc.min_element_wise(*borders), pc.max_element_wise(*borders)
    flat, row = pc.list_flatten(lists), pc.list_parent_indices(lists)
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), lists.offsets.take(row))
    before, after = pc.less(ordinal, low.take(row)), pc.greater_equal(ordinal, high.take(row))
    parts = []
    for role in (before, pc.invert(pc.or_(before, after)), after):
        sizes = np.bincount(row.filter(role).to_numpy(), minlength=len(lists))
        edges = pa.array(np.concatenate((np.zeros(1, np.int64), np.cumsum(sizes))), pa.int32())
        parts.append(pc.binary_join(pa.ListArray.from_arrays(edges, flat.filter(role)), ""))
    return count, parts


def split_texts(text: Column, first: Column, second: Column) -> Column:
    """A struct of ``n`` (units), ``prefix``, ``middle`` and ``suffix`` for each whole text; a null text counts as empty."""

    @F.arrow_udf("n bigint, prefix string, middle string, suffix string")
    def split(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        found = []
        for row, data, offsets in blocks(texts):
            rows = len(offsets) - 1
            count, parts = split_units(units(data, offsets), first.slice(row, rows), second.slice(row, rows))
            found.append(pa.StructArray.from_arrays([count.cast(pa.int64()), *parts], ["n", *PARTS]))
        return pa.concat_arrays(found) if found else pa.array([], pa.struct([("n", pa.int64()), *[(p, pa.string()) for p in PARTS]]))

    return split(text, first, second)


def rearrange(documents: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """``documents`` with ``n`` (units), ``form``, ``prefix``, ``middle``, ``suffix`` and ``output``.

    ``seed`` and ``key`` alone decide where a text is cut and how it is put together, so repeated
    rows are treated alike, and all rows without ``key`` too. Form ``psm`` has the middle
    last, ``spm`` the suffix first and the middle last, and ``plain`` is the text as it is. Plain are
    empty texts, null ones (their output is empty), texts that hold a mark, and a share of the others. Columns with the
    names of the new ones are replaced.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    digest = F.sha2(name, 256)
    number = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    whole = F.coalesce(F.col(text), F.lit(""))
    holds = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    plain = (whole == "") | holds | (number(2) % 100 >= REARRANGED)
    form = F.when(plain, "plain").when(number(3) % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    made = spare_name(documents, "_made")
    cut = documents.withColumn(made, F.struct(split_texts(F.col(text), number(0), number(1)).alias("cut"), form.alias("form"), whole.alias("whole")))
    marks = {"prefix": PREFIX, "middle": MIDDLE, "suffix": SUFFIX}
    marked = lambda *parts: F.concat(*[c for p in parts for c in (F.lit(marks[p]), F.col(f"{made}.cut.{p}"))])
    chosen = F.col(f"{made}.form")
    output = F.when(chosen == "plain", F.col(f"{made}.whole")).when(chosen == "psm", marked("prefix", "suffix", "middle")).otherwise(marked("suffix", "prefix", "middle"))
    return clear_names(cut, ["n", "form", "output", *PARTS]).select("*", f"{made}.cut.*", f"{made}.form", output.alias("output")).drop(made)


def restore(output: Column, form: Column) -> Column:
    """The text from which an output was made."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was rearranged, with digests of the output and of the text restored from it."""
    done = rearrange(read(spark, folder, "documents").select("doc_id", "text"))
    chars = lambda part: F.when(F.col("form") != "plain", F.length(part)).cast("long").alias(f"{part}_chars")
    return done.select(
        "doc_id", "n", "form", chars("prefix"), chars("middle"), F.sha2("output", 256).alias("output_sha256"), F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    )
