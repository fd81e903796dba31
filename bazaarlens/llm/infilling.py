"""Fill-in-the-middle: reorder texts so that a model learns to write what is missing.

A text is cut into a prefix, a middle and a suffix between units, a unit being a
word with the white space before it (white space at the end is a unit too). One
match of the whole text against repeated units keeps the end of every repetition,
so the list of ends gives both the number of units and the offsets of the cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.chunks import with_columns

# Possessive repetition: a unit never gives characters back, so a match takes linear time.
UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")
MARKERS = regex.compile("<[PSM]>")
ROWS = 256
ADDED = "n_units long, fim_form string, prefix_chars long, middle_chars long, fim_text string"


def infill(text: str, draws: list[int], plain_percent: int, spm_percent: int) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, prefix and middle length, and the reordered text, from four drawn numbers."""
    ends = [0, *UNITS.fullmatch(text).ends(1)]
    first, second, form, order = draws
    n = len(ends) - 1
    if not n or MARKERS.search(text) or form % 100 >= 100 - plain_percent:
        return n, "plain", None, None, text
    low, high = sorted((ends[first % (n + 1)], ends[second % (n + 1)]))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if order % 100 < spm_percent:
        return n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def fill_in_middle(
    df: DataFrame, row_id: str = "doc_id", text: str = "text", seed: int = 42, plain_percent: int = 50, spm_percent: int = 80
) -> DataFrame:
    """Reorder every whole text for infilling, or leave it plain.

    Returns the columns of ``df`` and

    * ``n_units``: units of the text,
    * ``fim_form``: ``plain``, ``psm`` (prefix, suffix, middle) or ``spm`` (suffix, prefix, middle),
    * ``prefix_chars``, ``middle_chars``: lengths in characters, null where plain,
    * ``fim_text``: the result, its parts led by ``<P>``, ``<S>`` and ``<M>``.

    They replace input columns of the same names. Cuts and form are drawn from
    the digest of ``seed`` and ``row_id``, so they do not depend on the order of
    rows or tasks; rows with equal ids draw alike, and a null id counts as empty
    text. A null text is treated as an empty one. Empty texts and texts that
    already hold a marker stay plain.
    """
    schema = with_columns(df.schema, ADDED)
    added = [part.split()[0] for part in ADDED.split(", ")]
    kept = [i for i, c in enumerate(df.columns) if c.lower() not in added]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(row_id).cast("string"), F.lit(""))), 256)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, ROWS):
                part = batch.slice(lo, ROWS)
                found = [
                    infill(value or "", [int(drawn[i : i + 8], 16) for i in (0, 8, 16, 24)], plain_percent, spm_percent)
                    for value, drawn in zip(part.column(where).to_pylist(), part.column(part.num_columns - 1).to_pylist())
                ]
                types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                new = [pa.array(values, kind) for values, kind in zip(zip(*found), types)]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in kept] + new, names=schema.names)

    where = df.columns.index(text)
    return df.select("*", digest.alias("__digest")).mapInArrow(run, schema)


def restored_text(fim_text: str = "fim_text", form: str = "fim_form") -> Column:
    """The original text, put together again from a reordered one and its form."""
    part = F.split(fim_text, "<[PSM]>")
    return (
        F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
        .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(F.col(fim_text))
    )
