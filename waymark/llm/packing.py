"""Pack documents into fixed-length training sequences, splitting only documents that exceed the capacity.

Spark tokenizes the documents, counts the pieces of each length, and ranks them. The plan is computed from that
histogram alone (`packing_plan`), and a join then assigns each ranked piece to its slot, so packing is global across
the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm.arrays import slice_by_bytes
from waymark.llm.corpus import deduplicate_by_id, to_valid_utf8
from waymark.llm.packing_plan import SequenceGroup, plan_sequences
from waymark.llm.token_ids import Encoder, validate_byte_level_bpe
from waymark.llm.vocabulary import Vocabulary
from waymark.operators.ordering import add_row_number
from waymark.runtime import create_report_df, stored

_BATCH_BYTES = 2**22
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "pieces",
    "copies",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of `capacity` tokens; the first may be shorter.

    The output columns are `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and `ids`
    as little-endian unsigned integers of `id_bytes` bytes each. A null or empty text yields only the end token. Rows
    are deduplicated by id, and each row with a null id is treated as a separate document. Other columns are ignored.
    """
    vocabulary = Vocabulary.load(tokenizer_file)
    validate_byte_level_bpe(vocabulary)
    token_dtype = np.dtype(f"<u{id_bytes}")
    if vocabulary.largest_id > np.iinfo(token_dtype).max:
        raise ValueError(
            f"The ids of {tokenizer_file} do not fit into {id_bytes} bytes"
        )
    end_token = np.array([end_id], token_dtype).tobytes()
    field_types = {
        "row": pa.int32(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }

    def split_into_pieces(row_index: int, ids: np.ndarray) -> Iterator[tuple]:
        data = ids.astype(token_dtype).tobytes() + end_token
        start = 0
        for piece_index, stop in enumerate(
            range(len(ids) % capacity + 1, len(ids) + 2, capacity)
        ):
            yield row_index, piece_index, start, stop - start, data[
                id_bytes * start : id_bytes * stop
            ]
            start = stop

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _BATCH_BYTES):
                encoded = enumerate(encoder.encode(batch["text"][row_slice]))
                pieces = pa.array(
                    [
                        piece
                        for i, ids in encoded
                        for piece in split_into_pieces(i, ids)
                    ],
                    pa.struct(field_types),
                )
                row_indices, *columns = pieces.flatten()
                yield pa.record_batch(
                    [batch["doc_id"][row_slice].take(row_indices), *columns],
                    ["doc_id", *list(field_types)[1:]],
                )

    texts_df = deduplicate_by_id(docs.select("doc_id", "text")).withColumn(
        "text", to_valid_utf8("text")
    )
    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    return texts_df.mapInArrow(
        tokenize_batches,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def _iter_slot_ranges(
    plan: Sequence[SequenceGroup], histogram: Mapping[int, int]
) -> Iterator[dict[str, int]]:
    """Yield the rank range of the pieces assigned to each sequence group and length, ranking all pieces by length."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=1))
    )
    sequence_id = 0
    for group in plan:
        offset = 0
        for length, copies in Counter(group.lengths).items():
            num_pieces = copies * group.sequences
            yield dict(
                zip(
                    _SLOT_COLUMNS,
                    (
                        length,
                        next_rank[length],
                        num_pieces,
                        copies,
                        sequence_id,
                        offset,
                    ),
                )
            )
            next_rank[length] += num_pieces
            offset += length * copies
        sequence_id += group.sequences


def assign_pieces_to_sequences(pieces_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece (doc_id, piece, length, and any other columns) a `sequence_id` and an `offset` within it.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are assigned in
    `doc_id`, `piece` order. Only the length histogram is collected and only the plan is broadcast; the size of both
    is bounded by the capacity. Empty input returns no rows.
    """
    wrapped_df = stored(pieces_df).select("length", F.struct("*").alias("row"))
    histogram = dict(wrapped_df.groupBy("length").count().collect())
    slot_ranges = list(
        _iter_slot_ranges(plan_sequences(histogram, capacity), histogram)
    )
    slots_df = create_report_df(
        pieces_df.sparkSession, slot_ranges, dict.fromkeys(_SLOT_COLUMNS, "bigint")
    )
    assigned_df = (
        add_row_number(wrapped_df, ["length", "row.doc_id", "row.piece"], "rank")
        .join(F.broadcast(slots_df), "length")
        .withColumn("turn", F.expr("rank - first_rank"))
        .filter("turn BETWEEN 0 AND pieces - 1")
    )
    row = F.col("row").withField(
        "sequence_id", F.expr("first_sequence + turn DIV copies")
    )
    row = row.withField("offset", F.expr("first_offset + turn % copies * length"))
    return assigned_df.select(row.alias("row")).select("row.*")


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Aggregate pieces by `sequence_id` into unpadded `ids`, with the pieces' `doc_ids` and `offsets` in order."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    return (
        assigned_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_bytes: int = 4,
) -> DataFrame:
    """Pack the output of `tokenize_into_pieces` into training sequences, with the schema of `assemble_sequences`.

    Full-capacity pieces are already complete sequences and are never shuffled; their sequence ids are not contiguous.
    Shorter pieces are assigned to sequences without carrying their token ids. Empty input returns no rows.
    """
    pieces_df = tokenize_into_pieces(docs, tokenizer_file, capacity, end_id, id_bytes)
    pieces_df = stored(pieces_df.withColumn("key", F.monotonically_increasing_id()))
    short_df = pieces_df.filter(F.col("length") < capacity)
    assignments_df = assign_pieces_to_sequences(short_df.drop("ids"), capacity).select(
        "key", "sequence_id", "offset"
    )
    full_df = pieces_df.filter(F.col("length") == capacity).selectExpr(
        f"{short_df.count()} + key AS sequence_id",
        "ids",
        "array(doc_id) AS doc_ids",
        "array(0L) AS offsets",
    )
    return assemble_sequences(short_df.join(assignments_df, "key")).union(full_df)
