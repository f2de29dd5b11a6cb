import os
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm import queries, tokens
from shoptrail.llm.packing import assemble_sequences, pack_pieces
from shoptrail.llm.packing_plan import fit_patterns, nnls, plan_layouts
from shoptrail.llm.tokens import Encoder, WordEncoder, tokenize_and_split
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, prose, make_texts_df

BYTE_TOKENIZER = "byte_bpe_50k.json"


def compute_expected_token_ids(
    texts: list[str | None], tokenizer_file: str = queries.TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]


def assert_packed(manifest: list, docs: list[tuple]) -> None:
    expected = [
        (
            row[0],
            piece,
            piece * 2048,
            len(chunk),
            zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
        )
        for row, ids in zip(
            docs, compute_expected_token_ids([row[1] for row in docs]), strict=True
        )
        for piece, chunk in enumerate(batched(ids, 2048))
    ]
    assert_same_rows([row[:5] for row in manifest], expected)
    sequences = defaultdict(list)
    for row in sorted(manifest, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *starts, end = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == starts and end <= 2048
    assert len(sequences) <= 1.002 * sum(row.length for row in manifest) / 2048 + 1


def test_packs_corpus_with_minimal_padding(spark, corpus_dir):
    docs = queries.read_table(spark, corpus_dir, "documents").collect()
    assert_packed(queries.packed_pieces(spark, corpus_dir).collect(), docs)


def test_packs_all_edge_case_rows(odd_docs, at_scale):
    assert_packed(queries.build_packing_manifest(odd_docs).collect(), EDGE_CASE_DOCS)


def test_splits_only_documents_exceeding_sequence_length(spark):
    pieces = queries.tokenize_documents(
        make_texts_df(spark, ["a " * 2047, "a " * 2048])
    ).drop("ids")
    assert_same_rows(pieces, [(0, 0, 0, 2048), (1, 0, 0, 2048), (1, 1, 2048, 1)])


def test_sequences_store_document_token_ids_at_offsets(spark):
    texts = [prose(seed, 1 + seed % 9) for seed in range(40)]
    pieces = tokenize_and_split(
        make_texts_df(spark, texts), Encoder.load(BYTE_TOKENIZER), 64, 0
    )
    actual = {}
    for row in assemble_sequences(pack_pieces(pieces, 64)).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual |= {
            doc_id: chunk.tolist()
            for doc_id, chunk in zip(row.doc_ids, chunks, strict=True)
        }
    assert actual == dict(enumerate(compute_expected_token_ids(texts, BYTE_TOKENIZER)))


def test_empty_input_returns_no_sequences(no_docs):
    assert queries.build_packing_manifest(no_docs).collect() == []


def test_cached_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    word_encoder, text_encoder = (
        encoder_cls.load(queries.TOKENIZER_FILE)
        for encoder_cls in (WordEncoder, Encoder)
    )
    edge_cases = st.sampled_from(
        [" ", "\n", " ", "́", "Σ", "'s", "İ", "<|endoftext|>", "12"]
    )
    texts = st.lists(
        st.lists(edge_cases | st.text(max_size=4)).map("".join), min_size=1
    )

    @settings(database=None, deadline=None, max_examples=200)
    @given(texts.map(pa.array))
    def assert_encoders_match(texts):
        assert all(
            map(np.array_equal, word_encoder.encode(texts), text_encoder.encode(texts))
        )

    assert_encoders_match()


def test_later_batches_do_not_invalidate_earlier_results():
    batches = [[""], ["one"], [None], ["\u00a0"], ["two words"], ["one"]]
    encoder = WordEncoder.load(queries.TOKENIZER_FILE)
    actual = [encoder.encode(pa.array(texts, pa.string()))[0] for texts in batches]
    assert [[*ids, 0] for ids in actual] == compute_expected_token_ids(
        [text for (text,) in batches]
    )


def test_word_encoder_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        WordEncoder.load(BYTE_TOKENIZER)


def test_patterns_find_optimal_packing_that_best_fit_misses():
    histogram = {7: 600, 6: 300}
    assert fit_patterns(histogram, 20) == [([7, 7, 6], 300)]
    # Best-fit packing would pair the length-4 pieces and need 150 + 200 sequences.
    assert sum(layout.repeats for layout in plan_layouts({4: 300, 3: 600}, 10)) == 300


@settings(database=None, deadline=None, max_examples=60)
@given(st.sampled_from([1, 7, 64, 600]), st.data())
def test_plan_allocates_one_slot_per_piece(capacity, data):
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 10**11))
    )
    slot_counts = Counter()
    for layout in plan_layouts(histogram, capacity):
        assert (
            0
            <= layout.room
            == capacity - sum(length * count for length, count in layout.runs)
        )
        for length, count in layout.runs:
            slot_counts[length] += count * layout.repeats
    assert slot_counts == histogram


def test_nnls_solution_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    matrix = rng.random((12, 40))
    target = rng.normal(1, 1, 12)
    solution = nnls(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() == 0
        and gradient.max() < 1e-8
        and np.allclose(gradient * solution, 0)
    )
