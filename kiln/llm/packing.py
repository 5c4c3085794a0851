"""Packing of tokenized documents into training sequences of one fixed length, with little padding."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.differencing import partition

WINDOW = 2048
#: The id that ends every document.
END_ID = 1
#: Windows that are filled together, and the parts of a window that no loose piece exceeds.
GROUP_WINDOWS, PARTS = 256, 4
#: Words remembered by a task, for each of its two tables.
REMEMBERED = 500_000
#: Texts whose ids show whether a tokenizer treats every word by itself, whatever its case.
PROBES = (
    "Hello WORLD, it's 2024!", "  two  spaces\tand\nlines ", "x86 a1b2 3.14 (ok) ?!... don't we'll O'Neil", "na\u00efve CAF\u00c9 \u00c6r\u00f8 stra\u00dfe",
    "e-mail@site.org/path_1#x <b>bold</b>", "\u4f60\u597d \u043c\u0438\u0440",
)


class WordEncoder(dict):
    """Token ids of words, as little-endian unsigned 32-bit numbers, each word encoded once.

    Takes any definition in the ``tokenizers`` format. Where a byte-pair vocabulary lower-cases, drops white space and
    never joins letters, digits and other characters in a token, a text's ids are those of its words in a row. Words of
    ASCII signs and western European letters are then split here and their parts looked up; any other word, and any text
    with a special token's string in it, goes through the whole tokenizer. So does every text of a tokenizer that gives
    other ids for ``PROBES``.
    """

    PLAIN = re.compile("[!-~ß-öø-ÿ]+")
    PARTS = re.compile("'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer, models, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [x.content.lower().encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts: dict[str, bytes] = {}
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {i: as_bytes(chr(i))[0][0] for i in range(0xC0, 0x100)}
        self.by_word = isinstance(self.tokenizer.model, models.BPE)
        self.by_word = self.by_word and all(self.encode(x.encode()) == self.whole(x) for x in PROBES)

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = str(word, "utf-8")
        if self.PLAIN.fullmatch(text):
            known = self.parts
            ids = b"".join([known[x] if x in known else self.part(x) for x in self.PARTS.findall(text)])
        else:
            ids = self.whole(text)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    def part(self, part: str) -> bytes:
        if len(self.parts) >= REMEMBERED:
            self.parts.clear()
        found = self.tokenizer.model.tokenize(part if part.isascii() else part.translate(self.letters))
        self.parts[part] = ids = array("I", [x.id for x in found]).tobytes()
        return ids

    def encode(self, text: bytes) -> bytes:
        lower = text.lower()  # of A to Z only
        if not self.by_word or any(x in lower for x in self.special):
            return self.whole(str(text, "utf-8"))
        return b"".join(map(self.__getitem__, lower.split()))


def fill_windows(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """A window and an offset in it for each piece: as few windows as differencing can fill evenly."""
    count = -(-int(lengths.sum()) // window)
    while True:
        part = partition(lengths, count)
        if np.bincount(part, lengths, count).max() <= window:
            break
        count += 1
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(lengths[order])
    begins = ends - lengths[order]
    first = np.searchsorted(part[order], part[order], "left")
    offsets = np.empty(len(lengths), np.int64)
    offsets[order] = begins - begins[first]
    return part, offsets


def pack(
    docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut every document of ``docs`` into pieces and lay them into sequences of ``window`` tokens.

    ``tokenizer`` is the path of a definition in the ``tokenizers`` format; the caller's process reads it.
    Every document ends with ``end_id``. Whole windows of a document are sequences by themselves. The
    rest is cut into pieces of at most a quarter window, and the pieces of neighbouring documents are
    divided over windows by multiway differencing; where a window would overflow, one more is used.

    One row for each piece: the id, ``start`` (tokens of the document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``token_ids`` (little-endian unsigned
    32-bit). Pieces of a sequence follow each other without gaps. A null or empty text is a document of one
    token. Repeated rows are packed as often as they occur. Nothing is shuffled and a task holds one group of
    windows at a time, however the rows are spread; sequence ids depend on the input's partitions.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    loose, group = max(1, window // PARTS), GROUP_WINDOWS * window
    source = docs.select(F.col(id_col).alias(id_col), F.col(text_col).cast("string").alias("text"))
    names = [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder(definition), np.array([end_id], "<u4").tobytes()
        used = TaskContext.get().partitionId() << 33
        pieces: list[tuple] = []  # id, start, length, tokens of the document, ids
        whole: list[tuple] = []
        held = 0

        def rows(kind: pa.DataType) -> Iterator[pa.RecordBatch]:
            nonlocal used, held
            found = []
            if pieces:
                part, offsets = fill_windows(np.array([x[2] for x in pieces]), window)
                found = [(*x[:4], used + int(p), int(o), x[4]) for x, p, o in zip(pieces, part, offsets)]
                used += int(part.max()) + 1
            found += [(*x[:4], used + i, 0, x[4]) for i, x in enumerate(whole)]
            used += len(whole)
            pieces.clear()
            whole.clear()
            held = 0
            if found:
                kinds = [kind, *[pa.int64()] * 5, pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*found), kinds)], names)

        kind = pa.int64()
        for batch in batches:
            kind = batch.schema.field(0).type
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode((text.as_buffer() or pa.py_buffer(b"")).to_pybytes()) + end
                doc, total, start = doc.as_py(), len(ids) // 4, 0
                while start < total:
                    rest = total - start
                    length = window if rest >= window else min(rest, loose)
                    (whole if length == window else pieces).append((doc, start, length, total, ids[4 * start : 4 * (start + length)]))
                    start += length
                    held += length
                    if held >= group:
                        yield from rows(kind)
        yield from rows(kind)

    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(
        run, f"`{id_col}` {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, token_ids binary"
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
