"""Pack examples into training sequences using vector bin packing.

Each sequence is a bin with three capacities: tokens, segments and loss tokens (tokens that count
toward the training loss). Sequences are filled greedily, one at a time. Of the pieces that fit, the
next one chosen maximizes the dot product of its demand vector and the remaining capacity, both
normalized by total capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

Each task tokenizes and packs its own partition in pools of a few thousand examples, which is enough
to fill every sequence in a pool except the last. No shuffle is required.
"""

import os
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.llm.texts import build_binary_array, iter_row_slices
from assayline.llm.tokenization import Encoder

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, ids binary"
)

_SLICE_BYTES = 4 * 2**20
_POOL_EXAMPLES = 2**14


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence.

    An example is split if it exceeds a limit on its own. If ``padding`` is set, an example is also
    split to fill a sequence when no whole piece fits and more than ``padding`` tokens are unused.
    """

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048
    padding: int | None = None

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    pool_tokens: int = 4_000_000,
) -> DataFrame:
    """Tokenize and pack ``examples``, returning one ``PIECES_SCHEMA`` row per piece.

    Each example consists of the token ids of the optional ``prompt`` column, then those of
    ``text``, then ``end_id``. Prompt tokens are masked from the loss, so only the last
    ``loss_tokens`` tokens of a piece count toward it. ``start`` is the piece's token offset in its
    example and ``offset`` is its token offset in the sequence. ``ids`` holds little-endian
    unsigned 32-bit integers. Sequence ids are unique but not consecutive.

    ``tokenizer_file`` is read on the driver; a relative path is resolved against the
    ``TOKENIZER_DIR`` environment variable. Null texts and prompts are treated as empty. Every row
    is packed regardless of its ``doc_id``. Ties go to the earlier piece. Other columns are dropped.
    """
    tokenizer_json = Path(
        os.environ.get("TOKENIZER_DIR", ""), tokenizer_file
    ).read_text("utf-8")
    tokenizer_bc = examples.sparkSession.sparkContext.broadcast(tokenizer_json)
    prompt_col = F.col(prompt) if prompt else F.lit("")
    input_df = examples.select(
        F.col("doc_id").cast("long"), prompt_col.alias("prompt"), "text"
    )
    # Sort deterministically so that a retried task builds the same sequences.
    input_df = input_df.sortWithinPartitions(*input_df.columns)
    return input_df.mapInArrow(
        partial(_pack_partition, tokenizer_bc, end_id, limits, pool_tokens),
        PIECES_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids``, segment lengths and loss tokens."""
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "loss_tokens", "ids"))
    )
    segments = F.col("segments")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_segments.alias("segments"))
        .select(
            "sequence_id",
            F.aggregate(
                segments["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            segments["length"].alias("lengths"),
            segments["loss_tokens"].alias("loss_tokens"),
        )
    )


def place_pieces(
    lengths: np.ndarray, prompt_lengths: np.ndarray, limits: SequenceLimits
) -> np.ndarray:
    """Pack one pool and return rows of (example, start, length, loss tokens, sequence, offset)."""
    pending = _PendingPieces(limits)
    for example_idx, (length, prompt_length) in enumerate(
        np.column_stack([lengths, prompt_lengths]).tolist()
    ):
        start = 0
        while start < length:
            masked_tokens = max(prompt_length - start, 0)
            size = min(
                length - start, limits.tokens, masked_tokens + limits.loss_tokens
            )
            pending.add(example_idx, start, size, max(size - masked_tokens, 0))
            start += size

    placements, sequence_idx = [], 0
    while pending.count:
        tokens_left = limits.tokens
        loss_tokens_left = limits.loss_tokens
        for segments_left in range(limits.segments, 0, -1):
            piece = pending.take_best(tokens_left, segments_left, loss_tokens_left)
            if (
                piece is None
                and limits.padding is not None
                and tokens_left > limits.padding
            ):
                piece = pending.take_best(
                    tokens_left, segments_left, loss_tokens_left, may_cut=True
                )
            if piece is None:
                break
            placements.append((*piece, sequence_idx, limits.tokens - tokens_left))
            tokens_left = tokens_left - piece[2]
            loss_tokens_left = loss_tokens_left - piece[3]
        sequence_idx += 1
    return np.array(placements, np.int64).reshape(-1, 6)


class _PendingPieces:
    """Pieces awaiting placement. Pieces with equal demands share a queue and are scored once."""

    def __init__(self, limits: SequenceLimits) -> None:
        self.count = 0
        self._scale = (
            1.0 / np.array([limits.tokens, limits.segments, limits.loss_tokens]) ** 2
        )
        self._columns: dict[tuple[int, int], int] = {}
        self._queues: dict[int, deque] = defaultdict(deque)
        # An empty queue has a zero demand vector, so it is never selected.
        self._demands = np.zeros((3, 256))

    def add(self, example_idx: int, start: int, tokens: int, loss_tokens: int) -> None:
        column = self._columns.setdefault((tokens, loss_tokens), len(self._columns))
        if column == self._demands.shape[1]:
            self._demands = np.pad(self._demands, ((0, 0), (0, 256)))
        self._demands[:, column] = tokens, 1, loss_tokens
        self._queues[column].append((example_idx, start, tokens, loss_tokens))
        self.count += 1

    def take_best(
        self,
        tokens_left: int,
        segments_left: int,
        loss_tokens_left: int,
        may_cut: bool = False,
    ) -> tuple[int, int, int, int] | None:
        """Pop the best piece for the remaining capacity, splitting it to fit if ``may_cut``."""
        if not tokens_left or not self.count:
            return None
        scores = (
            self._scale * (tokens_left, segments_left, loss_tokens_left)
        ) @ self._demands
        if not (may_cut and loss_tokens_left):
            scores *= (self._demands[0] <= tokens_left) & (
                self._demands[2] <= loss_tokens_left
            )
        column = int(scores.argmax())
        if not scores[column]:
            return None

        example_idx, start, length, loss_tokens = self._queues[column].popleft()
        self.count -= 1
        if not self._queues[column]:
            self._demands[:, column] = 0
        size = min(length, tokens_left, length - loss_tokens + loss_tokens_left)
        if size < length:
            self.add(
                example_idx,
                start + size,
                length - size,
                min(loss_tokens, length - size),
            )
        return example_idx, start, size, max(loss_tokens - length + size, 0)


def _pack_partition(
    tokenizer: Broadcast,
    end_id: int,
    limits: SequenceLimits,
    pool_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    next_sequence_id = TaskContext.get().partitionId() << 32
    for pool in _iter_pools(_tokenize(batches, tokenizer, end_id), pool_tokens):
        token_ids = pool["ids"].combine_chunks()
        lengths = np.diff(token_ids.offsets)
        pieces = place_pieces(lengths, pool["prompt_tokens"].to_numpy(), limits)
        # Sorted by example and start, the pieces cover the pool's token ids contiguously.
        example_idx, start, length, loss_tokens, sequence_idx, offset = pieces[
            np.lexsort(pieces.T[1::-1])
        ].T
        yield pa.record_batch(
            {
                "doc_id": pool["doc_id"].take(example_idx).combine_chunks(),
                "start": start,
                "length": length,
                "loss_tokens": loss_tokens,
                "doc_tokens": lengths[example_idx],
                "sequence_id": next_sequence_id + sequence_idx,
                "offset": offset,
                "ids": build_binary_array(
                    np.asarray(token_ids.flatten(), "<u4"), 4 * length
                ),
            }
        )
        next_sequence_id += sequence_idx.max() + 1


def _tokenize(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[pa.Table]:
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(tokenizer.value)
        for row_slice in iter_row_slices(batch["text"], _SLICE_BYTES, _POOL_EXAMPLES):
            prompt_ids, text_ids = (
                encoder.encode(batch[name][row_slice]) for name in ("prompt", "text")
            )
            parts = [_rows(ids) for ids in (prompt_ids, text_ids)]
            end_ids = np.full((len(text_ids), 1), end_id, np.uint32)
            token_ids = np.concatenate(
                list(chain.from_iterable(zip(*parts, end_ids, strict=True)))
            )
            offsets = np.add(prompt_ids.offsets, text_ids.offsets) + np.arange(
                len(text_ids) + 1
            )
            yield pa.table(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "prompt_tokens": np.diff(prompt_ids.offsets),
                    "ids": pa.LargeListArray.from_arrays(offsets, token_ids),
                }
            )


def _iter_pools(tables: Iterable[pa.Table], pool_tokens: int) -> Iterator[pa.Table]:
    pool = None
    for table in tables:
        pool = table if pool is None else pa.concat_tables([pool, table])
        if pool["ids"].nbytes >= 4 * pool_tokens or len(pool) >= _POOL_EXAMPLES:
            yield pool
            pool = None
    if pool is not None:
        yield pool


def _rows(list_array: pa.LargeListArray) -> list[np.ndarray]:
    return np.split(list_array.values.to_numpy(), list_array.offsets.to_numpy()[1:-1])
