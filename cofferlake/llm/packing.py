"""Pack documents into training sequences with balanced compute cost.

Attention does not cross document boundaries, so a piece of n tokens has a cost with linear and quadratic
terms in n, and a sequence's cost is the sum over its pieces. Pieces are assigned greedily, longest first,
to the lowest-cost sequence with enough free space.

Each task tokenizes its own documents and packs them in pools with a bounded token count. No shuffle is
needed, each text is tokenized once, and padding totals less than one sequence per pool.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    expr,
    lit,
    rpad,
    spark_partition_id,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cofferlake.llm.texts import decode_utf8, prepare_udf_input
from cofferlake.llm.tokens import Vocabulary

_ID_TYPE = np.dtype("<u4")
_PIECE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    ]
    + [("ids", pa.binary())]
)
_PIECES_PER_BATCH = 2048
_SEQUENCES_PER_PARTITION = 2**33


class Piece(NamedTuple):
    """A slice of `length` tokens from `start` in `document`, placed at `offset` in `sequence`. Indices are per pool."""

    sequence: int
    offset: int
    document: int
    start: int
    length: int


class _Document(NamedTuple):
    partition: int
    doc_id: int | None
    ids: np.ndarray


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        end_id: End-of-document token id, appended to every document.
        hidden_size: Model hidden size h. Per layer, n tokens cost 12*n*h^2 in matmuls and n^2*h in causal attention.
        pool_sequences: Approximate number of sequences balanced together and held in memory at once.
    """

    capacity: int = 2048
    end_id: int = 1
    hidden_size: int = 1024
    pool_sequences: int = 1024

    def cost(self, num_tokens: int) -> int:
        """Return the compute cost of a piece, in multiplications per layer."""
        return 12 * num_tokens * self.hidden_size**2 + num_tokens**2 * self.hidden_size

    def arrange(self, lengths: Sequence[int]) -> list[Piece]:
        """Pack documents of the given lengths into the minimum number of sequences.

        A document is split only if no sequence can fit its remaining tokens. It then fills the sequence with the
        most free space, and the remainder is requeued. Ties are broken by lowest document and sequence index.
        """
        pending = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
        heapify(pending)
        cost_heap = [
            (0, seq_index, self.capacity)
            for seq_index in range(-(-sum(lengths) // self.capacity))
        ]
        free_space_heap: list[tuple[int, int, int]] = []
        pieces = []
        while pending:
            negative_length, doc_index, start = heappop(pending)
            length = -negative_length
            while free_space_heap and -free_space_heap[0][0] >= length:
                negative_free_space, cost, seq_index = heappop(free_space_heap)
                heappush(cost_heap, (cost, seq_index, -negative_free_space))
            while cost_heap and cost_heap[0][2] < length:
                cost, seq_index, free_space = heappop(cost_heap)
                heappush(free_space_heap, (-free_space, cost, seq_index))
            if cost_heap:
                cost, seq_index, free_space = heappop(cost_heap)
            else:
                negative_free_space, cost, seq_index = heappop(free_space_heap)
                free_space = -negative_free_space
                heappush(pending, (free_space - length, doc_index, start + free_space))
                length = free_space
            pieces.append(
                Piece(seq_index, self.capacity - free_space, doc_index, start, length)
            )
            if free_space > length:
                heappush(
                    cost_heap,
                    (cost + self.cost(length), seq_index, free_space - length),
                )
        return sorted(pieces)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize `docs(doc_id, text)` and pack it into sequences. Every token belongs to exactly one piece.

    Returns `(doc_id, start, length, doc_tokens, sequence_id, offset, ids)` per piece, with `ids` encoded as
    little-endian unsigned 32-bit integers. A null or empty text yields only the end-of-document token.

    Sequence ids are unique but not consecutive. Sequences never span input partitions, so repartition
    first to mix sources. Each partition is sorted to keep packing deterministic across task retries.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder()
        end_token = np.array([config.end_id], _ID_TYPE)
        documents = (
            _Document(
                partition,
                doc_id,
                np.concatenate([encode(text), end_token], dtype=_ID_TYPE),
            )
            for batch in batches
            for partition, doc_id, text in zip(
                batch[0].to_pylist(), batch[1].to_pylist(), decode_utf8(batch[2])
            )
        )
        num_sequences = 0
        for pool in _iter_pools(documents, config.pool_sequences * config.capacity):
            pieces = config.arrange([len(document.ids) for document in pool])
            base_sequence_id = (
                pool[0].partition * _SEQUENCES_PER_PARTITION + num_sequences
            )
            for index in range(0, len(pieces), _PIECES_PER_BATCH):
                yield _to_record_batch(
                    pieces[index : index + _PIECES_PER_BATCH], pool, base_sequence_id
                )
            num_sequences += pieces[-1].sequence + 1

    texts = docs.select(
        spark_partition_id(),
        col("doc_id").cast("long"),
        prepare_udf_input("text").alias("text"),
    )
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, from_arrow_schema(_PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = PackingConfig.capacity, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into `(sequence_id, lengths, ids)`, keeping the piece lengths for the attention mask.

    A sequence is padded to `capacity`, unless its length is a power of two.
    """
    padded = rpad(
        "ids", capacity * _ID_TYPE.itemsize, lit(np.array([pad_id], _ID_TYPE).tobytes())
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            expr("sort_array(collect_list(struct(offset, length))).length AS lengths"),
            expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        )
        .withColumn(
            "ids", when(bit_count(F.length("ids")) == 1, col("ids")).otherwise(padded)
        )
    )


def _iter_pools(
    documents: Iterable[_Document], pool_tokens: int
) -> Iterator[list[_Document]]:
    pool, num_tokens = [], 0
    for document in documents:
        pool.append(document)
        num_tokens += len(document.ids)
        if num_tokens >= pool_tokens:
            yield pool
            pool, num_tokens = [], 0
    if pool:
        yield pool


def _to_record_batch(
    pieces: Sequence[Piece], pool: Sequence[_Document], base_sequence_id: int
) -> pa.RecordBatch:
    rows = []
    for seq_index, offset, doc_index, start, length in pieces:
        _, doc_id, token_ids = pool[doc_index]
        token_bytes = token_ids[start : start + length].tobytes()
        rows.append(
            (
                doc_id,
                start,
                length,
                len(token_ids),
                base_sequence_id + seq_index,
                offset,
                token_bytes,
            )
        )
    return pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)
