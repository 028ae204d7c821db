import os
from collections import defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from assayline.llm import queries
from assayline.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    place_pieces,
)
from tests.llm.corpus import prose, read_sample_rows, table, with_conflicting_columns


def make_encoder(tokenizer_file):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer_file))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_and_assert_contiguous(pieces, group_key, offset_key):
    """Group pieces by key and assert that each group's offsets are contiguous from 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_key]):
        assert piece[offset_key] == sum(
            previous["length"] for previous in groups[piece[group_key]]
        )
        groups[piece[group_key]].append(piece)
    return groups


def test_dot_product_heuristic_pairs_complementary_examples():
    # Longest-first packing would put the two long prompts together and need three sequences.
    lengths = np.array([5, 5, 4, 4])
    prompt_lengths = np.array([4, 4, 0, 0])
    placements = place_pieces(
        lengths, prompt_lengths, SequenceLimits(tokens=10, segments=4, loss_tokens=5)
    )
    assert placements[:, [0, 4]].tolist() == [[2, 0], [0, 0], [3, 1], [1, 1]]


def test_example_within_limits_is_split_only_to_avoid_padding():
    lengths = np.array([6] * 5)
    prompt_lengths = np.zeros(5, int)
    assert (
        place_pieces(lengths, prompt_lengths, SequenceLimits(10, 4, 10))[:, 2].tolist()
        == [6] * 5
    )
    assert (
        place_pieces(lengths, prompt_lengths, SequenceLimits(10, 4, 10, padding=0))[
            :, 4
        ].max()
        == 2
    )


@pytest.mark.parametrize(
    ("tokenizer", "padding"), [("word_bpe_49k.json", 2), ("byte_bpe_50k.json", None)]
)
def test_instruction_packing_preserves_tokens_and_respects_limits(
    spark, tokenizer, padding
):
    # The prompts and responses are synthetic.
    pairs = [(prose(n, n % 25), prose(-n, n % 13)) for n in range(80)] + [
        (None, None)
    ] * 9
    pairs += [("", prose(1, 3000)), ("Ça? ÉTÉ!!", "can't. !'s")]
    pairs += [("It's ΟΔΟΣ\u00a0x", "e\u0301 \u0301<|endoftext|>\x1c\x00 9.5\n")]
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    examples_df = with_conflicting_columns(
        table(spark, "doc_id bigint, ask string, text string", rows)
    )
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=40, padding=padding)
    packed_df = pack_examples(
        examples_df.repartition(2), tokenizer, 1, limits, prompt="ask"
    )
    pieces = packed_df.toArrow().to_pylist()
    encode = make_encoder(tokenizer)

    by_example = group_and_assert_contiguous(pieces, "doc_id", "start")
    for doc_id, prompt, text in rows:
        token_ids = np.frombuffer(
            b"".join(piece["ids"] for piece in by_example[doc_id]), "<u4"
        )
        assert token_ids.tolist() == [*encode(prompt), *encode(text), 1]
        assert (
            sum(piece["loss_tokens"] for piece in by_example[doc_id])
            == len(encode(text)) + 1
        )

    by_sequence = group_and_assert_contiguous(pieces, "sequence_id", "offset")
    for row in assemble_sequences(packed_df).toArrow().to_pylist():
        assert row["ids"] == b"".join(
            piece["ids"] for piece in by_sequence.pop(row["sequence_id"])
        )
        assert sum(row["lengths"]) <= 64 and len(row["lengths"]) <= 3
        assert sum(row["loss_tokens"]) <= 40
    assert not by_sequence


def test_packs_all_rows_with_null_or_duplicate_ids(spark):
    examples_df = table(
        spark, "doc_id bigint, text string", [(None, "a"), (1, "a"), (1, "a")]
    )
    assert pack_examples(examples_df, queries.TOKENIZER_FILE, 1).count() == 3


def test_sample_documents_pack_with_low_padding_overhead(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    encode = make_encoder(queries.TOKENIZER_FILE)
    pieces = queries.packed_pieces(spark, data_dir).toArrow().to_pylist()
    by_document = group_and_assert_contiguous(pieces, "doc_id", "start")
    for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text"):
        token_ids = np.array([*encode(text), 1], "<u4")
        assert sum(piece["length"] for piece in by_document[doc_id]) == len(token_ids)
        for piece in by_document[doc_id]:
            assert piece["ids_crc32"] == crc32(
                token_ids[piece["start"] :][: piece["length"]]
            )
            assert (
                piece["doc_tokens"] == len(token_ids)
                and piece["offset"] + piece["length"] <= 2048
            )
    num_sequences = len(group_and_assert_contiguous(pieces, "sequence_id", "offset"))
    assert sum(piece["length"] for piece in pieces) >= (2048 - 8) * (num_sequences - 1)
