"""Token counts from flat token files that carry no index.

A flat file is the token ids of many documents, one after another as
little-endian 16-bit numbers, each document closed by an end-of-document id.
The scan cuts files into blocks, finds the separators of each block in one
vectorised comparison, and stitches documents that cross blocks with a prefix
scan over the blocks' last separators.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.tables import read_table, settle
from larder.session import scratch_path

#: How a text is cut before byte pairs are merged: words, numbers, marks and spaces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: The first id that the vocabulary leaves free.
END_OF_DOCUMENT = 50_256
#: Tokens that one task reads at once.
BLOCK_TOKENS = 1 << 22
#: Characters after which a text is cut at the next place that allows it, which bounds a worker's memory.
STRETCH = 1 << 18
#: White space as the split pattern knows it, which doesn't count the separators that Python adds.
SPACE = r"[^\S\x1c-\x1f]"
#: Where the split pattern always ends a piece: before white space that follows another character.
PIECE_END = re.compile(rf"(?<=\S)(?={SPACE})")
#: White space so long that the split pattern would run out of stack.
GAP = re.compile(rf"(?<!{SPACE}){SPACE}{{{STRETCH},}}")
TOKEN = np.dtype("<u2")


def file_system(path: str):
    """(file system, path in it) for a URI or a plain path."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def stretches(text: str) -> Iterator[tuple[str, bool]]:
    """Parts whose tokens in a row are those of the text, and whether the part is one piece of the split pattern."""
    start, size = 0, len(text)
    while size - start > STRETCH:
        gap = GAP.search(text, start)
        stop = gap.start() if gap else size
        while stop - start > STRETCH and (cut := PIECE_END.search(text, start + STRETCH, stop)):
            yield text[start:cut.start()], False
            start = cut.start()
        yield text[start:stop], False
        start = stop
        if gap:
            # The last space goes with what follows.
            start = gap.end() - (gap.end() < size)
            yield text[stop:start], True
    yield text[start:], False


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, key: str = "doc_id", text: str = "text",
                      end_of_document: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenize ``docs`` into flat files below ``folder``; one row per document: path, ordinal, key.

    Each task attempt writes a file under a new name, and only files that the
    returned rows name belong to the result, so a lost executor leaves no
    half file behind.  Null and empty texts are documents without tokens.
    """
    with open(vocabulary, "rb") as f:
        ranks = f.read()
    fs, at = file_system(folder)
    fs.create_dir(at)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken

        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        by_pieces, as_one = [tiktoken.Encoding("flat", pat_str=p, mergeable_ranks=merges, special_tokens={}) for p in (SPLIT_PATTERN, "(?s:.+)")]
        path, ordinal, out = f"{folder}/{uuid.uuid4().hex}.bin", 0, None
        fs, at = file_system(path)
        for batch in batches:
            out = out or fs.open_output_stream(at, buffer_size=1 << 20)
            for text in batch["_text"]:
                for part, single in stretches(text or ""):
                    out.write(np.array((as_one if single else by_pieces).encode_ordinary(part), TOKEN).tobytes())
                out.write(np.array([end_of_document], TOKEN).tobytes())
            yield pd.DataFrame({"path": path, "ordinal": range(ordinal, ordinal + len(batch)), key: batch[key]})
            ordinal += len(batch)
        if out:
            out.close()

    rows = docs.select(F.col(key), F.col(text).alias("_text"))
    return settle(rows.mapInPandas(write, f"path string, ordinal long, {key} {rows.schema[key].dataType.simpleString()}"),
                  "token-files")


def scan_blocks(end_of_document: int, block_tokens: int):
    """Function over rows (path, block, length in bytes) that finds the documents' ends."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, block, length in zip(batch["path"], batch["block"], batch["length"], strict=True):
                fs, at = file_system(path)
                first, total = int(block) * block_tokens, int(length) // TOKEN.itemsize
                with fs.open_input_file(at) as f:
                    f.seek(first * TOKEN.itemsize)
                    tokens = np.frombuffer(f.read(min(block_tokens, total - first) * TOKEN.itemsize), TOKEN)
                ends = first + np.flatnonzero(tokens == end_of_document)
                if first + len(tokens) == total and len(tokens) and tokens[-1] != end_of_document:
                    ends = np.append(ends, total)  # the file's last document was left open
                yield pd.DataFrame({"path": [path], "block": [block], "ends": [ends.astype(np.int64)]})
    return scan


def count_tokens(files: DataFrame, end_of_document: int = END_OF_DOCUMENT,
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document in flat token files: path, ordinal, start, n_tokens.

    ``files`` lists path and length in bytes.  ``start`` is the token at which
    a document begins.  An empty file has no documents, two separators in a
    row enclose an empty one, and tokens after the last separator form a
    document of their own.
    """
    n_blocks = F.ceil(F.col("length") / (block_tokens * TOKEN.itemsize)).cast("long")
    blocks = files.where("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)).alias("block"))
    found = blocks.repartition("path", "block").mapInPandas(
        scan_blocks(end_of_document, block_tokens), "path string, block long, ends array<long>")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select(
        "path", "ends", F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("_last"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("_earlier"))
    each = stitched.select("path", "ends", "_last", "_earlier", F.posexplode("ends").alias("_i", "_end"))
    start = F.coalesce(F.get("ends", F.col("_i") - 1), F.col("_last")) + 1
    return each.select("path", (F.col("_earlier") + F.col("_i")).alias("ordinal"), start.alias("start"),
                       (F.col("_end") - start).alias("n_tokens"))


def count_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, read back from flat token files written for it."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    written = write_token_files(read_table(spark, sf_dir, "documents"), scratch_path(spark, "tokens"), vocabulary)
    files = spark.read.format("binaryFile").load([r["path"] for r in written.select("path").distinct().collect()])
    counts = count_tokens(files.select("path", "length"))
    name = F.substring_index("path", "/", -1)
    return (written.select("doc_id", name.alias("file"), "ordinal")
            .join(counts.select(name.alias("file"), "ordinal", "start", "n_tokens"), ["file", "ordinal"])
            .select("doc_id", "n_tokens", "file", "ordinal", "start"))
