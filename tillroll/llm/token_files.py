"""Store a corpus as a single sequence of token ids in compact, random-access files.

Each file contains complete documents and can be read independently::

    packed blocks | block offsets, including the final end | document ids | document ends | footer

The three arrays hold little-endian 64-bit integers. The footer stores the number of blocks,
documents and documents with a null id, which are written first.
"""

import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import files
from tillroll.llm.packing import BLOCK_SIZE, pack, unpack
from tillroll.llm.ragged import RaggedArray, batch_spans
from tillroll.llm.tasks import (
    arrow_schema,
    prepare_workers,
    to_record_batch,
    iter_slices,
    sanitise_text,
)
from tillroll.sources.folders import AppendOnlyFolder

_MAGIC = b"TOKPFOR1"
_FOOTER = struct.Struct("<3q8s")
_TOKENS_PER_READ = 1 << 18

_INDEX_SCHEMA = (
    "path string, number int, first_doc_id long, last_doc_id long, "
    "n_docs long, n_tokens long, n_bytes long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, token_ids array<int>"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    encoder: Callable[[pa.Array], RaggedArray],
    end_id: int,
    percentile: float = 90,
    file_tokens: int = 1 << 27,
) -> DataFrame:
    """Encode each ``text``, append ``end_id`` and write the token ids in ``doc_id`` order.

    Returns the directory's index, with one row per file. Texts are range-partitioned by ``doc_id``
    in one shuffle, and each task streams its partition into files of about ``file_tokens`` tokens.

    A null or empty text is written as ``end_id`` alone, and a text is never split across files.
    Null ids sort first, ties are broken by text, and duplicate rows are preserved. Other columns
    are ignored. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    output_dir, schema = AppendOnlyFolder(spark, output_dir).path, arrow_schema(
        _INDEX_SCHEMA
    )
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, tuple]]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                ids = broadcast_encoder.value(batch["text"][row_slice])
                terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
                yield len(terminated_ids), (
                    batch["doc_id"][row_slice],
                    RaggedArray.of_lengths(terminated_ids, ids.lengths + 1),
                )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_number, file_batches in enumerate(
            files.split_by_size(encode_batches(batches), file_tokens)
        ):
            path, stream = files.create(output_dir, ".tokens")
            with stream:
                entry = _write_file(stream, file_batches, percentile)
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "number": file_number, **entry}], schema
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitise_text().alias("text")
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    return files.commit_index(
        sorted_texts.mapInArrow(write_partition, _INDEX_SCHEMA), output_dir
    )


def read_token_files(index: DataFrame) -> DataFrame:
    """Read each document's ``doc_id``, ``token_ids`` and ``start`` offset in the full sequence."""
    prepare_workers(index.sparkSession)
    schema = arrow_schema(_DOCUMENTS_SCHEMA)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with files.open_file(entry["path"]) as source:
                for doc_ids, starts, ids in TokenFile(source).documents():
                    yield to_record_batch(
                        [doc_ids, entry["start"] + starts, ids.to_lists()], schema
                    )

    # This unpartitioned window stays small: it has one row per file, not per document.
    preceding_files = Window.orderBy("first_doc_id", "number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = F.coalesce(F.sum("n_tokens").over(preceding_files), F.lit(0))
    file_offsets = index.select("path", start.alias("start"))
    return file_offsets.repartition(max(index.count(), 1)).mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )


class TokenFile:
    """Random-access reader for an open token file."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - _FOOTER.size
        footer = (
            source.read_at(_FOOTER.size, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("not a token file, or one that was cut short")
        n_blocks, n_docs, n_null_ids, _ = _FOOTER.unpack(footer)
        metadata_size = 8 * (n_blocks + 1 + 2 * n_docs)
        metadata = np.frombuffer(
            source.read_at(metadata_size, footer_offset - metadata_size), "<i8"
        )
        self._blocks, doc_ids, doc_ends = np.split(
            metadata, [n_blocks + 1, n_blocks + 1 + n_docs]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids)
        self.offsets = np.concatenate([[0], doc_ends])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(
                f"{start} to {stop} lies outside the file's {self.offsets[-1]} ids"
            )
        bounds = self._blocks[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE) + 1]
        data = np.frombuffer(
            self._source.read_at(bounds[-1] - bounds[0], bounds[0]), np.uint8
        )
        return unpack(RaggedArray(data, bounds - bounds[0]))[start % BLOCK_SIZE :][
            : stop - start
        ]

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, RaggedArray]]:
        """Yield batches of document ids, start offsets within this file, and token ids."""
        for start, stop in batch_spans(np.diff(self.offsets), _TOKENS_PER_READ):
            bounds = self.offsets[start : stop + 1]
            ids = self.tokens(bounds[0], bounds[-1]).view("<i4")
            yield self.doc_ids[start:stop], bounds[:-1], RaggedArray(
                ids, bounds - bounds[0]
            )


def _write_file(
    stream: pa.NativeFile,
    batches: Iterable[tuple[pa.Array, RaggedArray]],
    percentile: float,
) -> dict:
    doc_id_chunks = []
    doc_lengths = []
    block_sizes = [[0]]

    def write_blocks(ids: np.ndarray) -> None:
        packed = pack(ids, percentile)
        stream.write(packed.values)
        block_sizes.append(packed.lengths)

    token_buffer = np.empty(0, np.int32)
    for doc_ids, ids in batches:
        # Concatenating copies the ids, so they do not keep their batch's texts in memory.
        doc_id_chunks.append(pa.concat_arrays([doc_ids]))
        doc_lengths.append(ids.lengths)
        token_buffer = np.concatenate([token_buffer, ids.values])
        full_blocks, token_buffer = np.split(
            token_buffer, [len(token_buffer) // BLOCK_SIZE * BLOCK_SIZE]
        )
        write_blocks(full_blocks)
    write_blocks(token_buffer)

    doc_ids = pa.concat_arrays(doc_id_chunks)
    doc_ends = np.cumsum(np.concatenate(doc_lengths))
    block_offsets = np.cumsum(np.concatenate(block_sizes))
    for array in (block_offsets, doc_ids.fill_null(0).to_numpy(), doc_ends):
        stream.write(array.astype("<i8"))
    stream.write(
        _FOOTER.pack(len(block_offsets) - 1, len(doc_ids), doc_ids.null_count, _MAGIC)
    )
    return {
        "first_doc_id": doc_ids[0].as_py(),
        "last_doc_id": doc_ids[-1].as_py(),
        "n_docs": len(doc_ids),
        "n_tokens": int(doc_ends[-1]),
        "n_bytes": stream.tell(),
    }
