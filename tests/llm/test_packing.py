import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cofferlake.llm.packing import PackingConfig, assemble_sequences, pack_documents
from cofferlake.llm.queries import TOKENIZER_FILE, packing_layout
from cofferlake.llm.tokens import Vocabulary
from tests.compare import sort_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    documents,
    make_prose,
    read_table_records,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def reference_packing(config, lengths):
    sequences = [[] for _ in range(-(-sum(lengths) // config.capacity))]
    pending = [(length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    pieces = []
    while pending:
        pending.sort(key=lambda entry: (-entry[0], entry[1]))
        length, doc_index, start = pending.pop(0)
        piece_length = min(length, config.capacity - min(map(sum, sequences)))
        candidates = [
            i
            for i, sequence in enumerate(sequences)
            if sum(sequence) + piece_length <= config.capacity
        ]
        target = min(candidates, key=lambda i: sum(map(config.cost, sequences[i])))
        pieces.append((target, sum(sequences[target]), doc_index, start, piece_length))
        sequences[target].append(piece_length)
        pending += [(length - piece_length, doc_index, start + piece_length)] * (
            piece_length < length
        )
    return sorted(pieces)


@given(st.lists(st.integers(1, 40), max_size=40))
@settings(max_examples=300, deadline=None, database=None)
def test_assigns_longest_piece_to_lowest_cost_sequence_with_capacity(lengths):
    config = PackingConfig(capacity=16, hidden_size=2)
    assert config.arrange(lengths) == reference_packing(config, lengths)


def test_selects_sequence_by_attention_cost_not_length():
    *_, last = sorted(
        PackingConfig(capacity=100, hidden_size=1).arrange([60, 35, 35, 10]),
        key=lambda piece: piece.document,
    )
    assert (last.sequence, last.offset) == (1, 70)


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(file):
    vocabulary = Vocabulary.load(file)
    choices = random.Random(0).choices
    encode = vocabulary.encoder()
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    fragments = [
        *" \n\t\r\xa0\x85\x1c\x00'sé7²中😀!",
        "  ",
        "'ll",
        "é",
        "the",
        "<|endoftext|>",
        "aaaa",
    ]
    texts = ["".join(choices(fragments, k=12)) for _ in range(3000)]
    texts += [
        "",
        "ab" * 50_000,
        " " * 1_100_000 + "x",
        "".join(f"{chr(code)}'s " for code in range(0xD800)),
    ]
    for text in texts:
        assert (
            encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_edge_case_documents_round_trip_through_packing(spark, vocabulary, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, make_prose(30_000, 0)),
    ]
    rows += [(i, make_prose(i, i)) for i in range(5, 60)]
    docs = with_clashing_columns(
        documents(spark, [text for _, text in rows], ids=[doc_id for doc_id, _ in rows])
    )
    packed = pack_documents(
        docs, vocabulary, PackingConfig(capacity=48, pool_sequences=10)
    )
    pieces = packed.collect()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, capacity=48).collect()
    }

    tokens = {
        sequence_id: np.frombuffer(row.ids, "<u4")
        for sequence_id, row in sequences.items()
    }
    unpacked = [
        (piece.doc_id, piece.start + index, token)
        for piece in pieces
        for index, token in enumerate(
            tokens[piece.sequence_id][piece.offset : piece.offset + piece.length]
        )
    ]
    assert sort_rows(unpacked) == sort_rows(
        (doc_id, *entry) for doc_id, text in rows for entry in enumerate(ids_of(text))
    )
    assert sorted(get_sequence_lengths(pieces)) == sorted(
        sum(row.lengths) for row in sequences.values()
    )
    for row in sequences.values():
        assert len(row.ids) // 4 == (
            sum(row.lengths) if sum(row.lengths).bit_count() == 1 else 48
        )
    assert pack_documents(documents(spark, []), vocabulary).isEmpty()


def test_packing_is_independent_of_row_order_within_partition(spark, vocabulary):
    docs = documents(spark, [make_prose(3, seed) for seed in range(40)]).coalesce(1)
    by_id, by_text = (
        pack_documents(
            docs.orderBy(col), vocabulary, PackingConfig(16, pool_sequences=3)
        )
        for col in docs.columns
    )
    assert collect_rows(by_id) == collect_rows(by_text)


def test_layout_covers_all_documents_with_minimal_padding_and_no_shuffle(
    spark, medium_extracts, ids_of
):
    ids = {
        doc["doc_id"]: np.array(ids_of(doc["text"]), "<u4")
        for doc in read_table_records(medium_extracts, "documents")
    }
    layout = packing_layout(spark, medium_extracts)
    packed_lengths = defaultdict(int)
    pieces = sorted(layout.collect())
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (packed_lengths[doc_id], len(ids[doc_id]))
        assert checksum == zlib.crc32(ids[doc_id][start : start + length])
        packed_lengths[doc_id] += length
    assert packed_lengths == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert (
        max(get_sequence_lengths(pieces)) == 2048
        and np.mean(get_sequence_lengths(pieces)) > 0.995 * 2048
    )
    assert "Exchange" not in get_physical_plan(layout)
