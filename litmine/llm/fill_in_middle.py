"""Fill-in-the-middle training texts by piece tables.

A document is a list of pieces, each a view (start and length) into a buffer that never
changes: the text as Arrow holds it, or a mark. Cutting a document splits its piece, an
order of prefix, middle and suffix permutes the pieces, and the inverse order restores
the text. Digests read the pieces one after the other; characters are copied only to
write an output text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from litmine.llm.tables import text_slices

SEED = 7
RATE = 100  # percent of the documents to rearrange
SUFFIX_FIRST = 50  # percent of those that begin with their suffix
# Each part follows its own mark: P for the prefix, S for the suffix, M for the middle.
MARKS = {"p": memoryview(b"<P>"), "s": memoryview(b"<S>"), "m": memoryview(b"<M>")}
READING_ORDER = "pms"

Pieces = list[memoryview]


def line_ends(text: memoryview) -> np.ndarray:
    """Where each line ends, its line feed included; a last line may lack one."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if not len(text) or len(ends) and ends[-1] == len(text) else np.append(ends, len(text))


def arranged(parts: dict[str, memoryview], form: str) -> Pieces:
    """Marked parts in the order that ``form`` spells, psm or spm."""
    return [piece for part in form for piece in (MARKS[part], parts[part])]


def restored(output: memoryview, form: str) -> Pieces:
    """The original text as pieces of an output text."""
    if form == "plain":
        return [output]
    told = bytes(output)
    places = [told.index(MARKS[part]) for part in form]
    parts = {part: output[at + len(MARKS[part]):end]
             for part, at, end in zip(form, places, [*places[1:], len(told)])}
    return [parts[part] for part in READING_ORDER]


def digest(pieces: Pieces) -> str:
    """SHA-256 of the text that the pieces spell."""
    told = hashlib.sha256()
    for piece in pieces:
        told.update(piece)
    return told.hexdigest()


def _texts(column: pa.Array) -> Iterator[memoryview]:
    """Views of the texts of an Arrow column; null counts as empty."""
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1].tolist()
    whole = memoryview(data or b"").cast("B")
    return (whole[a:b] for a, b in zip(ends, ends[1:]))


def _characters(piece: memoryview) -> int:
    return len(str(piece, "utf-8"))


def fill_in_middle(docs: DataFrame, seed: int = SEED, rate: int = RATE,
                   suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Cut every text into prefix, middle and suffix at line ends, and put the middle last.

    Takes doc_id and text; other columns are ignored. Returns one row per input row:
    doc_id, n (lines), form (psm, spm or plain), prefix_chars, middle_chars (null if
    plain), output (the text to train on) and its output_sha256. ``seed`` and the doc_id
    alone decide the cuts and the form, so reruns agree. Empty and null texts, texts that
    contain a mark, and those beyond ``rate`` percent stay plain. Rows without doc_id
    share one draw.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            rows = []
            for text, drawn in zip(_texts(batch.column(1)), batch.column(2).to_pylist()):
                h1, h2, h3, h4 = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
                ends = line_ends(text)
                n = len(ends)
                told = bytes(text)
                if not told or h3 % 100 >= rate or any(mark in told for mark in MARKS.values()):
                    rows.append((n, "plain", None, None, told, digest([text])))
                    continue
                a, b = (int(ends[k - 1]) if k else 0 for k in sorted((h1 % (n + 1), h2 % (n + 1))))
                parts = {"p": text[:a], "m": text[a:b], "s": text[b:]}
                form = "spm" if h4 % 100 < suffix_first else "psm"
                pieces = arranged(parts, form)
                rows.append((n, form, _characters(parts["p"]), _characters(parts["m"]),
                             b"".join(pieces), digest(pieces)))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), (
                pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()))]
            columns[4] = columns[4].cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), draw).mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, "
             "output_sha256 string")


def restore(outputs: DataFrame) -> DataFrame:
    """Rebuild the texts from ``output`` and ``form``; adds text and text_sha256 to each row.

    A null output gives an empty text; a null form counts as plain. Columns of these two
    names are replaced.
    """
    outputs = outputs.drop("text", "text_sha256")
    at, form_at = outputs.columns.index("output"), outputs.columns.index("form")
    schema = StructType([*outputs.schema, *StructType.fromDDL("text string, text_sha256 string")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, at):
            pieces = [restored(output, form or "plain") for output, form in
                      zip(_texts(batch.column(at)), batch.column(form_at).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([b"".join(p) for p in pieces], pa.binary()).cast(pa.string()),
                 pa.array(map(digest, pieces), pa.string())], schema.names)

    return outputs.mapInArrow(run, schema)
