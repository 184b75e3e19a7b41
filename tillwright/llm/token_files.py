"""Read and write training sequences as Arrow IPC files.

The token ids of all documents are packed, in ``doc_id`` order, into fixed-length sequences. Each task writes one shard
for its ``doc_id`` range. A shard is an Arrow stream of fixed-size record batches plus a footer with their offsets, so
sequence n can be located arithmetically and read zero-copy from a memory map. Its columns are:

- ``input_ids``: fixed-size list of uint16, or of uint32 if the vocabulary requires it;
- ``attention_mask``: fixed-size list of booleans, false only for the padding in a shard's last sequence;
- ``document_end``: fixed-size list of booleans marking each document's final end-of-document (EOD) id, since that id
  can also occur inside a text;
- ``doc_ids``: the documents that end in the sequence.

The Parquet table ``index`` in the same directory lists the shards in order. Each task attempt writes to a unique file
name and the index is written last, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.arrays import to_list_array
from tillwright.llm.tasks import (
    Batches,
    map_batches,
    open_for_reading,
    open_for_writing,
)
from tillwright.llm.tokenizing import DocumentEncoder, EncodedDocuments, sort_by_doc_id
from tillwright.operators.ranking import with_running_total
from tillwright.operators.staging import working_tables
from tillwright.sources import files

_SHARD_SCHEMA = (
    "shard int, file string, n_documents long, n_tokens long, n_sequences long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


@dataclass(frozen=True)
class BatchLayout:
    """Shape and padding settings for the record batches."""

    sequence_length: int = 2048
    sequences_per_batch: int = 256
    pad_id: int = 0


class SequenceFile:
    """Random-access reader for the sequences of one shard, for use in a training loop."""

    def __init__(self, path: str):
        self._reader = pa.ipc.open_file(open_for_reading(path))
        self._per_batch = int(self._reader.schema.metadata[b"sequences_per_batch"])
        last_batch_index = self._reader.num_record_batches - 1
        self._length = (
            last_batch_index * self._per_batch
            + self._reader.get_batch(last_batch_index).num_rows
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return one sequence as zero-copy views, keyed by column name."""
        if not 0 <= index < self._length:
            raise IndexError(f"There is no sequence {index} among {self._length}")
        batch = self._reader.get_batch(index // self._per_batch)
        return {
            name: batch[name][index % self._per_batch].values
            for name in batch.schema.names
        }

    def batches(self) -> Batches:
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


def write_sequences(
    documents_df: DataFrame,
    directory: str,
    encoder: DocumentEncoder,
    layout: BatchLayout = BatchLayout(),
    shards: int | None = None,
) -> DataFrame:
    """Tokenize the documents without truncation and write the packed sequences to ``directory``.

    The directory must be accessible to the executors and must not already contain an index.

    Returns the index: ``shard``, ``file``, ``n_documents``, ``n_tokens``, ``n_sequences`` and ``start`` (the number of
    tokens in all earlier shards). A null or empty text is encoded as just the EOD id, and a long text spans multiple
    sequences. Rows with a null id are dropped, duplicates are kept, and rows with the same id are ordered by text.
    Other columns are ignored. An empty input produces no shards and an empty index.
    """
    spark = documents_df.sparkSession
    if files.exists(spark, f"{directory}/index"):
        raise FileExistsError(f"{directory} already holds sequences")
    files.make_directory(spark, directory)
    sorted_df = sort_by_doc_id(documents_df, shards)
    with working_tables(spark) as stage:
        shards_df = stage(
            map_batches(
                sorted_df,
                lambda batches: _write_shard(batches, directory, encoder, layout),
                _SHARD_SCHEMA,
            )
        )
        index_df = with_running_total(shards_df, ["shard"], "n_tokens", "start")
        index_df.withColumn("start", F.col("start") - F.col("n_tokens")).write.parquet(
            f"{directory}/index"
        )
    return read_index(spark, directory)


def read_index(spark: SparkSession, directory: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
        f"{directory}/index"
    )


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Reconstruct the tokenized documents from the shards written by ``write_sequences``.

    The columns are ``doc_id``, ``start`` (token offset across all documents), ``n_tokens`` and ``ids`` (little-endian
    uint32 values). Both ``n_tokens`` and ``ids`` include the EOD id.
    """
    index_df = read_index(spark, directory).select("file", "start")

    def read_shards(batches: Batches) -> Batches:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_file_documents(
                    SequenceFile(f"{directory}/{shard['file']}"), shard["start"]
                )

    return map_batches(
        index_df.repartition(max(1, index_df.count())), read_shards, _DOCUMENT_SCHEMA
    )


def _write_shard(
    batches: Batches, directory: str, encoder: DocumentEncoder, layout: BatchLayout
) -> Batches:
    packed_batches = _pack_sequences(encoder.encode(batches), encoder.dtype, layout)
    batch = next(packed_batches, None)
    if batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.arrow"
    n_documents = n_tokens = n_sequences = 0
    with open_for_writing(f"{directory}/{file_name}") as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        while batch is not None:
            writer.write_batch(batch)
            n_documents += batch["document_end"].values.true_count
            n_tokens += batch["attention_mask"].values.true_count
            n_sequences += batch.num_rows
            batch = next(packed_batches, None)
    counts = {
        "n_documents": [n_documents],
        "n_tokens": [n_tokens],
        "n_sequences": [n_sequences],
    }
    yield pa.record_batch(
        {"shard": pa.array([partition_id], pa.int32()), "file": [file_name], **counts}
    )


def _pack_sequences(
    chunks: Iterable[EncodedDocuments], dtype: np.dtype, layout: BatchLayout
) -> Batches:
    """Pack the tokens into full record batches, followed by a partial batch for any remainder."""
    capacity = layout.sequence_length * layout.sequences_per_batch
    ids = np.empty(0, dtype)
    end_mask = np.empty(0, bool)
    doc_ids = np.empty(0, np.int64)
    for chunk in chunks:
        chunk_end_mask = np.zeros(len(chunk.ids), bool)
        chunk_end_mask[np.cumsum(chunk.lengths) - 1] = True
        ids = np.append(ids, chunk.ids)
        end_mask = np.append(end_mask, chunk_end_mask)
        doc_ids = np.append(doc_ids, chunk.doc_ids)
        while len(ids) >= capacity:
            n_documents = np.count_nonzero(end_mask[:capacity])
            yield _build_batch(
                ids[:capacity], end_mask[:capacity], doc_ids[:n_documents], layout
            )
            ids = ids[capacity:]
            end_mask = end_mask[capacity:]
            doc_ids = doc_ids[n_documents:]
    if len(ids):
        yield _build_batch(ids, end_mask, doc_ids, layout)


def _build_batch(
    ids: np.ndarray, end_mask: np.ndarray, doc_ids: np.ndarray, layout: BatchLayout
) -> pa.RecordBatch:
    length = layout.sequence_length
    padding = (0, -len(ids) % length)
    flat_columns = {
        "input_ids": np.pad(ids, padding, constant_values=layout.pad_id),
        "attention_mask": np.pad(np.ones(len(ids), bool), padding),
        "document_end": np.pad(end_mask, padding),
    }
    columns = {
        name: pa.FixedSizeListArray.from_arrays(pa.array(values), length)
        for name, values in flat_columns.items()
    }
    columns["doc_ids"] = to_list_array(
        doc_ids, flat_columns["document_end"].reshape(-1, length).sum(axis=1)
    )
    return pa.record_batch(
        columns, metadata={"sequences_per_batch": str(layout.sequences_per_batch)}
    )


def _read_file_documents(file: SequenceFile, start: int) -> Batches:
    pending_ids = np.empty(0, "<u4")
    for batch in file.batches():
        ends = (
            np.flatnonzero(
                batch["document_end"].flatten().to_numpy(zero_copy_only=False)
            )
            + len(pending_ids)
            + 1
        )
        ids = np.concatenate(
            [pending_ids, batch["input_ids"].flatten().to_numpy()], dtype="<u4"
        )
        offsets = np.append(0, ends)
        buffers = [
            None,
            pa.py_buffer((offsets * ids.itemsize).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.Array.from_buffers(pa.binary(), len(ends), buffers),
            }
        )
        start = start + offsets[-1]
        pending_ids = ids[offsets[-1] :]
