"""Training-order shards: token ids of fixed-length sequences, in a keyed random order.

Texts are tokenized and cut into pieces of one sequence length.  A keyed
Feistel permutation, walked until it lands in range, gives every piece its
place in the order, so no table of the order is stored.  The places are wider
than the number of pieces, which is therefore not needed beforehand: texts are
tokenized once and their ids shuffled once.  Each shard file holds one range
of places at a fixed stride; the short ends of texts are joined there, in the
order of their places, to whole sequences.  A sequence's slot is its rank in
the whole order.  Training can resume at any slot with one seek, at
``byte_offset`` of its shard.

Places follow from the documents alone, so the same rows give the same shards
however they are partitioned.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow
import pyarrow.fs
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pastcast.llm.secrets import SPLIT, load_ranks
from pastcast.llm.shared import Shared
from pastcast.session import save_table

SEQUENCE_TOKENS = 512
#: Bytes of text in a shard; about half as many bytes of token ids.
SHARD_TEXT = 64 << 20
END = 50_256
PLACES = 10**15


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of range(size): four Feistel rounds on the next even power of two, walked into range."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(1, 1 << 63, size=4, dtype=np.uint64)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return (left << half) | right

    slots = once(index.astype(np.uint64))
    outside = np.flatnonzero(slots >= size)
    while len(outside):
        slots[outside] = once(slots[outside])
        outside = outside[slots[outside] >= size]
    return slots.astype(np.int64)


class Encoder:
    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.made = ranks, None

    def ids(self, text: str) -> np.ndarray:
        if self.made is None:
            self.made = tiktoken.Encoding("ids", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        return np.append(self.made.encode_ordinary(text), END).astype("<u2")


def _pieces(docs: DataFrame, vocabulary_path: str, length: int) -> DataFrame:
    """number, doc_id, piece, tokens: every text's ids in pieces of ``length``, the last of a text mostly shorter.

    Numbers count up from a hash of the document.
    """
    columns = ["number", "doc_id", "piece", "tokens"]
    shared = Shared(docs.sparkSession, Encoder(load_ranks(vocabulary_path)))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, first in zip(batch.doc_id, batch.text, batch["first"], strict=True):
                ids = shared.get().ids(text)
                rows += [((first + k) % PLACES, doc_id, k, ids[k * length : (k + 1) * length].tobytes()) for k in range(-(-len(ids) // length))]
            yield pd.DataFrame(rows, columns=columns)

    # As text, since pandas turns whole numbers beside nulls into floats.
    doc_id = F.col("doc_id").cast("string")
    texts = docs.where("text <> ''").select(doc_id.alias("doc_id"), "text", F.pmod(F.xxhash64(doc_id, "text"), F.lit(PLACES)).alias("first"))
    return texts.mapInPandas(cut, "number long, doc_id string, piece int, tokens binary")


class _Shard:
    """One shard file: whole pieces as they come, and the ends of texts joined to sequences."""

    def __init__(self, stream: pyarrow.NativeFile, stride: int) -> None:
        self.stream, self.stride, self.written = stream, stride, 0
        self.rest, self.owners = b"", []

    def _write(self, tokens: bytes, owners: list) -> tuple[int, int, list]:
        self.stream.write(tokens + np.full((self.stride - len(tokens)) // 2, END, "<u2").tobytes())
        self.written += 1
        return self.written - 1, len(tokens) // 2, owners

    def add(self, tokens: bytes, doc_id: str | None) -> Iterator[tuple[int, int, list]]:
        """Position, number of ids and documents of each sequence that this piece completes."""
        if len(tokens) == self.stride:
            yield self._write(tokens, [doc_id])
            return
        self.rest, self.owners = self.rest + tokens, [*self.owners, doc_id]
        if len(self.rest) >= self.stride:
            yield self._write(self.rest[: self.stride], self.owners)
            self.rest = self.rest[self.stride :]
            self.owners = [doc_id] if self.rest else []

    def finish(self) -> Iterator[tuple[int, int, list]]:
        """The last sequence, filled up with end marks."""
        if self.rest:
            yield self._write(self.rest, self.owners)


def _file_system(spark: SparkSession, folder: str) -> str:
    """The folder with its file system, which is Spark's default one if the path names none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString()


def write_training_shards(
    docs: DataFrame,
    vocabulary_path: str,
    out_dir: str,
    key: int = 2024,
    length: int = SEQUENCE_TOKENS,
    shard_text: int = SHARD_TEXT,
) -> DataFrame:
    """Write the shards below ``out_dir`` and return one row per sequence.

    Columns: slot, shard (file name), byte_offset, n_tokens (without padding),
    doc_ids (the documents in it, in order).  Ids are 16-bit little-endian.
    Null and empty texts have no tokens and are in no sequence; repeated rows
    are written as often as they occur, and a null doc_id stays null.  Other
    columns are ignored.  A task that runs again writes the same bytes to the
    same place.  ``out_dir`` must be a new folder on a file system that every
    executor reaches; without a scheme it lies on Spark's default one.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shards = max(1, -(-text_bytes // shard_text))
    width = -(-PLACES // shards)

    def places(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), PLACES, key))

    placed = _pieces(docs, vocabulary_path, length).withColumn("place", F.pandas_udf(places, "long")("number")).drop("number")
    ranged = placed.repartitionById(shards, F.expr(f"int(place div {width})"))
    stride, target = 2 * length, _file_system(docs.sparkSession, out_dir)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = pyarrow.fs.FileSystem.from_uri(target)
        files.create_dir(root, recursive=True)
        name, shard = None, None
        draft = f"{root}/.draft-{uuid.uuid4().hex}"

        def listed(sequences: Iterable[tuple[int, int, list]]) -> pd.DataFrame:
            return pd.DataFrame(sequences, columns=["position", "n_tokens", "doc_ids"]).assign(shard=name)

        for rows in batches:
            if shard is None and len(rows):
                name = f"shard-{rows.place.iloc[0] // width:08d}.bin"
                shard = _Shard(files.open_output_stream(draft), stride)
            yield listed(s for tokens, doc_id in zip(rows.tokens, rows.doc_id, strict=True) for s in shard.add(tokens, doc_id))
        if shard is not None:
            yield listed(shard.finish())
            shard.stream.close()
            files.move(draft, f"{root}/{name}")

    schema = "position long, n_tokens int, doc_ids array<string>, shard string"
    in_order = ranged.sortWithinPartitions("place", "doc_id", "piece", "tokens")
    index = save_table(in_order.mapInPandas(write, schema), "shard-index")
    # One row per shard: the slot of its first sequence.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = index.groupBy("shard").agg(F.count("*").alias("n"))
    firsts = sizes.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    slot, offset = F.col("first") + F.col("position"), F.col("position") * stride
    doc_ids = F.col("doc_ids").cast("array<long>").alias("doc_ids")
    return index.join(firsts, "shard").select(slot.alias("slot"), "shard", offset.alias("byte_offset"), "n_tokens", doc_ids)
