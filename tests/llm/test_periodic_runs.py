import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.made_up import (
    create_documents_df,
    replace_random_words,
    edge_case_documents,
    generate_text,
    count_column_values,
)
from tillbook.llm.arrays import BLOCK_BYTES
from tillbook.llm.periodic_runs import (
    DEFAULT_REPETITION,
    RepetitionConfig,
    collapse_runs,
    find_runs,
)
from tillbook.llm.run_tiles import Tiling, z_function


def generate_nested_repeats(seed):
    """Generate text with nested, overlapping runs by repeating a few words at several scales and truncating at random."""
    rng, words = random.Random(seed), []
    while len(words) < 600:
        unit = words[-rng.randint(1, 90) :] + rng.choices("abc", k=rng.randint(0, 3))
        words += (unit * 30)[: int(len(unit) * rng.uniform(0, 4)) + rng.randint(0, 25)]
    return " ".join(words)


def fibonacci_words(n_words):
    previous, current = "a", "ab"
    while len(current) < n_words:
        previous, current = current, current + previous
    return " ".join(current)


def collect_results(result_df):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.runs)), row.collapsed)
        for row in result_df.collect()
    )


def expected(rows, config):
    for doc_id, text in rows:
        words = brute_force.words(text)
        runs = brute_force.find_periodic_runs(
            words, config.min_words, config.min_repeats
        )
        yield doc_id, tuple(runs), brute_force.collapsed(words, runs)


@settings(deadline=None)
@given(st.lists(st.integers(0, 1), min_size=1), st.integers(1, 40))
def test_z_function_matches_definition(words, n_shifts):
    lengths = {
        shift: len(commonprefix([words, words[shift:]])) for shift in range(1, n_shifts)
    }
    assert z_function(words, n_shifts) == {
        shift: length for shift, length in lengths.items() if length
    }


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "repetition",
    [
        DEFAULT_REPETITION,
        RepetitionConfig(tile_words=1),
        RepetitionConfig(2, 2, 10),
        RepetitionConfig(50, 4, 99),
    ],
)
def test_runs_match_brute_force(spark, sample_documents, repetition):
    rows = [(n, generate_nested_repeats(n)) for n in range(150)] + [
        (150, fibonacci_words(3000))
    ]
    rows += [
        (
            200 + n,
            replace_random_words(f"{generate_text(n, 2 + n * 7)} " * 12, n, n % 4),
        )
        for n in range(40)
    ]
    rows += [row for row in edge_case_documents() if row[0] != 911] + sample_documents[
        :60
    ]
    assert collect_results(
        find_runs(create_documents_df(spark, rows), repetition)
    ) == Counter(expected(rows, repetition))


def test_detects_minimum_length_runs_at_any_offset_and_ignores_shorter_runs(spark):
    rows, expected_runs = [], []
    for period in (1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 32, 63, 64, 65):
        for start in range(0, 40, 3):
            for n_missing in (0, 1):
                length = max(24, 3 * period) - n_missing
                words = [
                    *range(-start, 0),
                    *(i % period for i in range(length)),
                    *["end"] * (start % 2),
                ]
                expected_runs.append(
                    (len(rows), () if n_missing else ((start, period, length),))
                )
                rows.append((len(rows), " ".join(map(str, words))))
    assert (
        sorted(
            row[:2]
            for row in collect_results(find_runs(create_documents_df(spark, rows)))
        )
        == expected_runs
    )


def test_merges_runs_across_tiles_for_text_larger_than_block(spark):
    chapter = [f"chapter{i:023d}" for i in range(100_000)]
    text = " ".join(["intro", *["tick", "tock"] * 50_000, *chapter * 3, "outro"])
    assert len(text) > BLOCK_BYTES
    (result,) = (
        find_runs(create_documents_df(spark, [(1, text)]))
        .select("runs", "collapsed")
        .collect()
    )
    assert list(map(tuple, result.runs)) == [
        (1, 2, 100_000),
        (100_001, 100_000, 300_000),
    ]
    assert result.collapsed.split() == ["intro", "tick", "tock", *chapter, "outro"]


def test_tiles_cover_only_repetitive_regions_and_have_bounded_size():
    codes = np.concatenate([np.arange(100, 50_000), np.arange(50_000) % 5])
    tiling = Tiling(codes, np.array([len(codes)]), 16)
    assert not len(tiling.tiles(DEFAULT_REPETITION.octave(2), 1000).text)
    tiles = tiling.tiles(DEFAULT_REPETITION.octave(4), 1000)
    assert tiles.first_word.min() == 49_900 and len(tiles.text) > 50
    assert (tiles.end - tiles.first_word).max() < 1100


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 1), max_size=30), min_size=1),
    st.sampled_from([1, 2, 4, 8]),
)
def test_tiles_are_independent_of_adjacent_texts(texts, min_period):
    def get_tile_text_indices(block):
        codes = np.array([code for text in block for code in text], int)
        n_words = np.array(list(map(len, block)))
        return (
            Tiling(codes, n_words, 4)
            .tiles(RepetitionConfig(8, 2).octave(min_period), 5)
            .text.tolist()
        )

    assert get_tile_text_indices(texts) == [
        i for i, text in enumerate(texts) for _ in get_tile_text_indices([text])
    ]


def test_collapse_runs_only_modifies_texts_with_runs(spark):
    docs = create_documents_df(
        spark,
        [(1, "so\n" + "and on " * 20 + "it goes"), (2, "left\n alone "), (None, None)],
    )
    cleaned_df = collapse_runs(docs)
    assert cleaned_df.columns == docs.columns
    assert count_column_values(cleaned_df, "doc_id", "text", "runs") == Counter(
        [
            (1, "so\nand on it goes", "extra"),
            (2, "left\n alone ", "extra"),
            (None, None, "extra"),
        ]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text_has_no_runs(spark, rows):
    assert collect_results(find_runs(create_documents_df(spark, rows))) == Counter(
        (doc_id, (), "") for doc_id, _ in rows
    )


def test_config_rejects_min_repeats_of_one():
    with pytest.raises(ValueError):
        RepetitionConfig(min_repeats=1)


def test_collapse_runs_preserves_surrounding_whitespace(spark):
    prefix = "  Title\r\n\n\tindented  line\n"
    repeated_line = "buy it now\n"
    suffix = "\nThe end. \n"
    docs = create_documents_df(
        spark,
        [
            (1, prefix + repeated_line * 30 + suffix),
            (2, repeated_line * 30),
            (3, None),
            (4, " \n"),
        ],
    )
    expected_texts = {
        1: prefix + repeated_line + suffix,
        2: repeated_line,
        3: None,
        4: " \n",
    }
    assert (
        dict(collapse_runs(docs).select("doc_id", "text").collect()) == expected_texts
    )
