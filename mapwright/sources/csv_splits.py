"""CSV records from files that are read in splits.

Spark reads a CSV file whose fields may hold line breaks in one task, because a
line alone does not tell whether it begins a record.  The quotes before it do: an
even number of them means that no field is open.  So the quotes of every split are
counted first, their running parity per file says which splits begin inside a
field, and then each task puts the lines of its splits together on its own.  Only
records that cross from one split into the next are joined afterwards.

Quotes must be doubled inside quoted fields and may not stand in others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# What a piece of text is, in the order in which pieces can follow in a split: a
# further part of a record from the split before, the header of the file, the
# beginning of a record that goes on in the next split, or a whole record.
REST, HEADER, BEGINNING, RECORD = range(4)


def _lines(spark: SparkSession, path) -> DataFrame:
    """The lines of all files with the file and the split that they come from."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        (F.col("_metadata.file_block_length") < F.col("_metadata.file_size")).alias("split"))


def _open_splits(lines: DataFrame) -> set[tuple[int, int]]:
    """The splits that begin inside a quoted field, as (file, start).

    Files that fit one split are not read for this.  The driver gets two numbers
    per split at most, 16 bytes for a hundred megabytes of text.
    """
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    splits = lines.where("split").groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1))
    return {tuple(row) for row in splits.withColumn("before", before).where("before % 2 = 1")
            .select("file", "start").collect()}


def _assemble(batches, inside: set[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """Put the lines of each split together to records."""
    split, parts, part_kind, first = None, [], RECORD, False

    def out(texts, kind) -> pa.RecordBatch:
        n = len(texts)
        return pa.RecordBatch.from_arrays(
            [pa.array([split[0]] * n, pa.int64()), pa.array([split[1]] * n, pa.int64()),
             pa.array(np.full(n, kind, np.int32)), texts], ["file", "start", "kind", "text"])

    def close(kind):
        """The open record as one text; HEADER if it is the first of its file."""
        nonlocal parts, first
        text, parts = "\n".join(parts), []
        if first and kind != REST and text.strip("\r"):
            first, kind = False, HEADER
        return out(pa.array([text], pa.string()), kind)

    for batch in batches:
        files, starts = (batch.column(c).to_numpy() for c in ("file", "start"))
        borders = np.flatnonzero((np.diff(files) != 0) | (np.diff(starts) != 0)) + 1
        for a, b in zip([0, *borders], [*borders, len(files)]):
            if a == b:
                continue
            if split != (int(files[a]), int(starts[a])):
                if parts:
                    yield close(part_kind)
                split = int(files[a]), int(starts[a])
                first, open_field, part_kind = split[1] == 0, split in inside, REST if split in inside else BEGINNING
            lines = batch.column("line").slice(a, b - a)
            odd = np.cumsum(pc.count_substring(lines, '"').to_numpy()) & 1
            # Whether a field is open after each line, and which lines begin a record.
            open_after = odd ^ int(open_field)
            begins = np.flatnonzero(np.append(int(open_field), open_after[:-1]) == 0)
            head = int(begins[0]) if len(begins) else len(lines)
            if head:
                parts += lines.slice(0, head).to_pylist()
                if not open_after[head - 1]:
                    yield close(RECORD if part_kind == BEGINNING else REST)
                    part_kind = BEGINNING
            open_field = bool(open_after[-1])
            if not len(begins):
                continue
            whole = begins[:-1] if open_field else begins
            upto = int(begins[-1]) if open_field else len(lines)
            if len(whole):
                records = pc.binary_join(pa.ListArray.from_arrays(
                    pa.array(np.append(whole, upto), pa.int32()), lines.cast(pa.string())), "\n")
                records = records.filter(pc.not_equal(pc.utf8_rtrim(records, "\r"), ""))
                if first and len(records):
                    yield out(records.slice(0, 1), HEADER)
                    records, first = records.slice(1), False
                yield out(records, RECORD)
            if open_field:
                parts = lines.slice(upto).to_pylist()
    if parts:
        yield close(part_kind)


def split_records(spark: SparkSession, path) -> DataFrame:
    """The records of CSV files as texts, in ``record``, without the headers.

    Blank lines are left out.  A field that is never closed reaches to the end of
    its file.
    """
    lines = _lines(spark, path)
    inside = _open_splits(lines)
    pieces = lines.select("line", "file", "start").mapInArrow(
        lambda batches: _assemble(batches, inside), "file long, start long, kind int, text string")
    if not inside:
        whole = pieces.where(F.col("kind") != HEADER).select("text")
    else:
        begun = F.count_if(F.col("kind") != REST).over(Window.partitionBy("file").orderBy("start", "kind"))
        crossing = (pieces.where(F.col("kind") != RECORD).withColumn("record", begun).groupBy("file", "record")
                    .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "text"))).alias("parts"))
                    .where(~F.exists("parts", lambda part: part["kind"] == HEADER)))
        whole = pieces.where(F.col("kind") == RECORD).select("text").unionByName(
            crossing.select(F.array_join("parts.text", "\n").alias("text")))
    return whole.select(F.regexp_replace("text", r"\r+\z", "").alias("record"))
