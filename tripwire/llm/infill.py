"""Rearrange documents for fill-in-the-middle training, and restore them.

A text is cut twice, between runs of letters or other single characters, into a
prefix, a middle and a suffix, and written with marks so that the middle comes
last: `<P>`prefix`<S>`suffix`<M>`middle (form `psm`) or
`<S>`suffix`<P>`prefix`<M>`middle (`spm`). Some texts stay as they are
(`plain`): empty ones, those that contain a mark, and a fixed share of the
rest. The document's id and the epoch alone decide form and cuts, so a
repeated run gives the same result, and another epoch another one.

All texts of a batch are moved at once. Each segment's displacement is entered
where the segment begins, in an array of differences over the batch's bytes;
its running sum tells every byte how far it moves. Restoring finds the marks and
gathers the bytes back the same way.

Null texts read as empty. Rows without an id share one form and pair of cuts;
repeated rows give equal results. Columns with a name that an operator adds are
replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.llm.batches import text_slices, with_columns

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
IS_LETTER = np.array([chr(byte).isalpha() and byte < 128 for byte in range(256)])


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and the bounds between texts (one more than there are texts)."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.empty(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def to_texts(data: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))


def displacements(begins: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """The shift of each of `size` bytes, given where the segments begin, in order, and the shift of each segment.

    Where segments are empty, several begin at one byte, and the last of them decides.
    """
    changes = np.zeros(size + 1, np.int64)
    np.add.at(changes, begins.ravel(), np.diff(shifts.ravel(), prepend=0))
    return np.cumsum(changes[:-1])


def cut_units(data: np.ndarray, bounds: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of units of each text, and the bytes where its middle and suffix begin.

    `draws` has two numbers for each text; modulo its number of gaps they name the units before the cuts.
    """
    letter = IS_LETTER[data]
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    units = np.append(np.flatnonzero(begins), len(data))
    first = np.searchsorted(units, bounds)
    count = np.diff(first)
    return count, units[first[:-1, None] + np.sort(draws % (count[:, None] + 1), axis=1)]


def rearrange(data: np.ndarray, bounds: np.ndarray, cuts: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Move every segment to its place in the output and write the marks; returns bytes and bounds."""
    marked, suffix_first = forms != PLAIN, forms == SUFFIX_FIRST
    out_bounds = bounds + MARK * 3 * np.concatenate([[0], np.cumsum(marked)])
    begins = np.column_stack([bounds[:-1], cuts])
    prefix, middle, suffix = np.diff(np.column_stack([begins, bounds[1:]]), axis=1).T
    start = out_bounds[:-1]
    # Where the output holds each segment's first byte, which follows the segment's mark.
    places = np.column_stack(
        [
            start + MARK + np.where(suffix_first, suffix + MARK, 0),
            start + prefix + suffix + 3 * MARK,
            start + MARK + np.where(suffix_first, 0, prefix + MARK),
        ]
    )
    shifts = np.where(marked[:, None], places - begins, (start - bounds[:-1])[:, None])
    out = np.empty(out_bounds[-1], np.uint8)
    out[np.arange(len(data)) + displacements(begins, shifts, len(data))] = data
    for mark, place in zip((PREFIX, MIDDLE, SUFFIX), places[marked].T):
        out[place[:, None] - MARK + np.arange(MARK)] = np.frombuffer(mark, np.uint8)
    return out, out_bounds


def put_back(data: np.ndarray, bounds: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of `rearrange`, from its output and the forms alone."""
    marked = forms != PLAIN
    found = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")) & np.isin(data[1:-1], list(b"PSM")))
    of = np.searchsorted(bounds, found, side="right") - 1
    found = found[marked[of] & (found + MARK <= bounds[of + 1])]  # one text's end and the next one's start make no mark
    if len(found) != 3 * marked.sum():
        raise ValueError("an output does not hold the three marks of its form")
    segments = np.repeat(bounds[:-1, None], 3, axis=1)  # a plain text is all prefix, followed by nothing
    segments[~marked, 1:] = bounds[1:][~marked, None]
    sizes = np.column_stack([np.diff(bounds), np.zeros((len(forms), 2), np.int64)])
    one, two, last = found.reshape(-1, 3).T
    swap = forms[marked] == SUFFIX_FIRST
    ends = bounds[1:][marked]
    segments[marked] = np.column_stack([np.where(swap, two, one), last, np.where(swap, one, two)]) + MARK
    sizes[marked] = np.column_stack([np.where(swap, last - two, two - one), ends - last, np.where(swap, two - one, last - two)]) - MARK
    text_bounds = np.concatenate([[0], np.cumsum(sizes.sum(axis=1))])
    begins = (np.cumsum(sizes) - sizes.ravel()).reshape(-1, 3)
    size = int(text_bounds[-1])
    return data[np.arange(size) + displacements(begins, segments - begins, size)], text_bounds


def fill_in_middle(documents: DataFrame, epoch: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Replace `text` by `output`, with `form`, `units` and the characters of prefix and middle (null if plain).

    `suffix_first_percent` is the share of form `spm` among the texts that are not plain.
    """
    keep = [name for name in documents.columns if name not in ("text", "units", "form", "prefix_chars", "middle_chars", "output")]
    digest = F.sha2(F.concat(F.lit(f"{epoch}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda place: F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")
    text = F.coalesce("text", F.lit(""))
    stays = (text == "") | (draw(2) % 100 >= 100 - plain_percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        stays |= text.contains(mark.decode())
    form = F.when(stays, PLAIN).when(draw(3) % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "_text"):
                data, bounds = text_bytes(texts)
                forms = rows["_form"].to_numpy(zero_copy_only=False)
                units, cuts = cut_units(data, bounds, np.column_stack([rows["_one"].to_numpy(), rows["_other"].to_numpy()]))
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                plain = forms == PLAIN
                yield with_columns(
                    rows,
                    keep,
                    units=pa.array(units),
                    form=rows["_form"],
                    prefix_chars=pa.array(chars[cuts[:, 0]] - chars[bounds[:-1]], mask=plain),
                    middle_chars=pa.array(chars[cuts[:, 1]] - chars[cuts[:, 0]], mask=plain),
                    output=to_texts(*rearrange(data, bounds, cuts, forms)),
                )

    counts = [T.StructField(name, T.LongType()) for name in ("prefix_chars", "middle_chars")]
    added = [T.StructField("units", T.LongType()), T.StructField("form", T.StringType()), *counts, T.StructField("output", T.StringType())]
    drawn = documents.select(*keep, text.alias("_text"), form.alias("_form"), draw(0).alias("_one"), draw(1).alias("_other"))
    return drawn.mapInArrow(run, T.StructType([*(documents.schema[name] for name in keep), *added]))


def restore(outputs: DataFrame) -> DataFrame:
    """Add the column `text`, rebuilt from `output` and `form`."""
    keep = [name for name in outputs.columns if name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "output"):
                forms = rows["form"].to_numpy(zero_copy_only=False)
                yield with_columns(rows, keep, text=to_texts(*put_back(*text_bytes(texts), forms)))

    schema = T.StructType([*(outputs.schema[name] for name in keep), T.StructField("text", T.StringType())])
    return outputs.select(*keep).mapInArrow(run, schema)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's form and cuts, with digests of the rearranged text and of the text restored from it."""
    restored = restore(fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256")
    return restored.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", *digests)
