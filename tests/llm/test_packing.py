import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.made_up import (
    create_documents_df,
    edge_case_documents,
    count_column_values,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.arrays import BLOCK_BYTES
from tillbook.llm.bin_patterns import (
    BinPattern,
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_sizes,
    reduce_by_dominance,
)
from tillbook.llm.packing import (
    PackingConfig,
    PackingReport,
    split_into_pieces,
    pack_documents,
    packing_report,
    assign_to_sequences,
)
from tillbook.llm.vocabulary import Vocabulary, resolve_tokenizer_path


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(resolve_tokenizer_path(queries.PACKING_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))


def count_packed_lengths(patterns):
    counts = Counter()
    for items, bins in patterns:
        counts.update({size: n * bins for size, n in items})
    return counts


def expected_pieces(rows, tokenizer, config):
    """Yield the expected ``(doc_id, piece, start, length, packed_ids)`` for each piece of each document."""
    for doc_id, text in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            config.end_id,
        ]
        for piece, end in enumerate(reversed(range(len(ids), 0, -config.capacity))):
            piece_ids = ids[max(end - config.capacity, 0) : end]
            yield doc_id, piece, end - len(piece_ids), len(piece_ids), struct.pack(
                f"<{len(piece_ids)}I", *piece_ids
            )


def check_contiguous_loads(assigned_rows):
    """Assert that each sequence's pieces are contiguous from offset 0 and return the token count per sequence."""
    sequences = defaultdict(list)
    for row in sorted(assigned_rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    return [sum(sequences[sequence_id]) for sequence_id in range(len(sequences))]


@settings(deadline=None, max_examples=1500)
@given(
    st.integers(1, 9).flatmap(
        lambda min_size: st.lists(st.integers(min_size, 24), max_size=10)
    )
)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed, remaining = reduce_by_dominance(Counter(sizes), 30)
    assert count_packed_lengths(fixed) + Counter(remaining) == Counter(sizes)
    assert all(pattern.load <= 30 for pattern in fixed)
    remaining_bins = brute_force.min_bin_count(list(Counter(remaining).elements()), 30)
    assert sum(
        pattern.bins for pattern in fixed
    ) + remaining_bins == brute_force.min_bin_count(sizes, 30)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(1, 30), max_size=9), st.sampled_from([30, 31]))
def test_lower_bound_is_between_volume_bound_and_optimum(sizes, capacity):
    assert (
        sum(sizes) / capacity
        <= bin_count_lower_bound(Counter(sizes), capacity)
        <= brute_force.min_bin_count(sizes, capacity)
    )


def test_packing_report_proves_optimality_despite_heavy_padding(spark):
    pieces = with_conflicting_columns(
        spark.range(30).selectExpr("if(id < 10, 70, 35) AS length")
    )
    config = PackingConfig(100, 0)
    assert packing_report(pieces.filter("length = 70"), config) == PackingReport(
        10, 700, 10, 300, 10
    )
    assert packing_report(pieces, config) == PackingReport(30, 1400, 20, 600, 17)
    assert packing_report(pieces.limit(0), config) == PackingReport(0, 0, 0, 0, 0)


def test_dominance_reduction_fixes_singles_pairs_and_triples():
    fixed, remaining = reduce_by_dominance(
        {99: 4, 70: 2, 30: 3, 60: 1, 39: 1, 42: 1, 25: 1}, 100
    )
    assert not remaining
    assert fixed == [
        BinPattern(((99, 1),), 4),
        BinPattern(((70, 1), (30, 1)), 2),
        BinPattern(((60, 1), (39, 1)), 1),
        BinPattern(((42, 1), (30, 1), (25, 1)), 1),
    ]


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 12)))
def test_patterns_match_per_item_best_fit(counts):
    patterns = best_fit_decreasing(counts, 40)
    assert count_packed_lengths(patterns) == counts and len(patterns) <= 2 * len(counts)
    loads = sorted(pattern.load for pattern in patterns for _ in range(pattern.bins))
    assert loads == brute_force.best_fit_loads(Counter(counts).elements(), 40)


def test_plan_for_trillions_of_pieces_is_compact_and_near_optimal():
    counts = {size: 10**12 // (size + 200) for size in range(1, 2049)}
    patterns = pack_sizes(counts, 2048)
    assert count_packed_lengths(patterns) == counts and len(patterns) <= 3 * 2048
    assert 2048 * sum(pattern.bins for pattern in patterns) < 1.0001 * sum(
        size * n for size, n in counts.items()
    )


@pytest.mark.usefixtures("many_partitions")
def test_skewed_lengths_are_assigned_as_planned_and_other_columns_are_preserved(spark):
    pieces = with_conflicting_columns(
        spark.range(6000).selectExpr(
            "id % 5000 AS id", "if(id % 2 = 0, 7, id % 97 + 1) AS length"
        )
    )
    assigned_df = assign_to_sequences(pieces, PackingConfig(100, 0))
    assert count_column_values(
        assigned_df, "id", "length", "rank"
    ) == count_column_values(pieces, "id", "length", "rank")
    patterns = pack_sizes(Counter(row.length for row in pieces.collect()), 100)
    assert check_contiguous_loads(assigned_df.collect()) == [
        pattern.load for pattern in patterns for _ in range(pattern.bins)
    ]


def test_packed_sequences_preserve_every_document(spark, vocabulary, library):
    rows = (
        edge_case_documents()
        + [(n, " a" * n) for n in (62, 63, 64, 127, 128)]
        + [(1, "x<|endoftext|>y")]
    )
    config = PackingConfig(64, end_id=50256)
    actual = Counter()
    for sequence in pack_documents(
        create_documents_df(spark, rows), vocabulary, config
    ).collect():
        assert len(sequence.packed_ids) == 4 * sequence.n_tokens <= 4 * 64
        boundaries = [0, *accumulate(piece.length for piece in sequence.pieces)]
        assert [
            *(piece.offset for piece in sequence.pieces),
            sequence.n_tokens,
        ] == boundaries
        for offset, length, doc_id, piece in sequence.pieces:
            actual[
                doc_id,
                piece,
                bytes(sequence.packed_ids[4 * offset : 4 * (offset + length)]),
            ] += 1
    assert actual == Counter(
        (*row[:2], row[4]) for row in expected_pieces(rows, library, config)
    )


def test_text_larger_than_block_is_split_without_token_loss(spark, vocabulary, library):
    (token,), n_words = library.encode(" international").ids, BLOCK_BYTES // 10
    pieces = split_into_pieces(
        create_documents_df(spark, [(1, " international" * n_words)]),
        vocabulary,
        PackingConfig(2048, 0),
    )
    packed = b"".join(row.packed_ids for row in sorted(pieces.collect()))
    assert packed == struct.pack("<I", token) * n_words + bytes(4)


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert not pack_documents(
        create_documents_df(spark, []), vocabulary, PackingConfig(8, 0)
    ).collect()


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_null_or_out_of_range_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        assign_to_sequences(
            spark.createDataFrame([(length,)], "length long"), PackingConfig(8, 0)
        )


def test_query_matches_reference_ids_and_packs_no_worse_than_best_fit(
    spark, corpus_dir, sample_documents, library
):
    result_df = queries.packed_pieces(spark, corpus_dir)
    columns = [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert result_df.dtypes == [
        (name, "int" if name == "piece" else "bigint") for name in columns
    ]
    pieces = [
        (*row[:4], zlib.crc32(row[4]))
        for row in expected_pieces(sample_documents, library, PackingConfig(2048, 0))
    ]
    assert count_column_values(result_df, *columns[:5]) == Counter(pieces)
    loads = check_contiguous_loads(result_df.collect())
    assert max(loads) <= 2048 and len(loads) <= len(
        brute_force.best_fit_loads([row[3] for row in pieces], 2048)
    )
