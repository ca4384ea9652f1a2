"""Brute-force reference implementations of the operators in plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations, dropwhile, groupby

import numpy as np

from tillbook.llm.katz import MAX_DISCOUNTED_COUNT, RESERVED_MASS
from tillbook.llm.licences import EQUIVALENT_SPELLINGS


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text):
    return words((text or "").encode().lower().decode())


def shingles(text, width):
    tokens = lowercase_words(text)
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def meets_jaccard_threshold(left, right, threshold):
    return bool(left and right) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def find_connected_components(rows, width, threshold):
    """Return ``(doc_id, n_shingles, component_id)`` for each row."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        sizes = sorted([len(shingle_sets[i]), len(shingle_sets[j])])
        if sizes[0] + 1 >= threshold * sizes[1] and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], threshold
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels, strict=True):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    return [
        (row[0], len(shingle_sets[i]), min(ids_by_label[labels[i]], default=None))
        for i, row in enumerate(rows)
    ]


def find_repeated_spans(texts, length):
    """Yield, for each text, the maximal byte spans covered by repeated substrings of ``length`` bytes."""
    contents = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        content[i : i + length]
        for content in contents
        for i in range(len(content) - length + 1)
    )
    for content in contents:
        spans = []
        for i in range(len(content) - length + 1):
            if substring_counts[content[i : i + length]] > 1:
                start = spans.pop()[0] if spans and i <= spans[-1][1] else i
                spans.append((start, i + length))
        yield tuple(spans)


def split_around_spans(text, spans):
    removed_offsets = {i for start, end in spans for i in range(start, end)}
    runs = groupby(
        enumerate((text or "").encode()),
        lambda indexed_byte: indexed_byte[0] in removed_offsets,
    )
    return [
        bytes(byte for _, byte in run) for is_removed, run in runs if not is_removed
    ]


def compute_base_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def normalize_licence(text):
    """Return the text's letters and digits in lower case, without copyright statements or list markers."""
    normalized_lines = []
    for line in (text or "").lower().split("\n"):
        stripped = "".join(
            dropwhile(lambda char: not char.isalnum() and char not in "©(", line)
        )
        year_pattern = r"(\d{4}|[\[<{](year|yyyy))"
        if re.match(
            rf"copyright[ :\t]*(\(c\)|©|{year_pattern})|©|\(c\) *{year_pattern}",
            stripped,
        ):
            sentences = re.split(r"(?<=[.;,] )|(?=all rights reserved)", stripped)[1:]
            line = "".join(
                dropwhile(
                    lambda sentence: not re.search(
                        r"rights reserved|licen|commercial", sentence
                    ),
                    sentences,
                )
            )
        elif marker := re.match(r"\(?(\d\d?[.)]|[a-z]\)|[ivx]{2,4}\))[ \t]", stripped):
            line = stripped[marker.end() :]
        line = "".join(filter(str.isalnum, line.replace("&", "and")))
        for spelling, canonical in EQUIVALENT_SPELLINGS.items():
            line = line.replace(spelling, canonical)
        normalized_lines.append(line)
    return "".join(normalized_lines)


def hash_features(text, width, n_buckets):
    tokens = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    ngrams = [
        tokens[i : i + n]
        for n in range(1, width + 1)
        for i in range(len(tokens) - n + 1)
    ]
    return len(tokens), [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]


def rank_by_importance(rows, target_texts, percent, min_words, width, n_buckets, seed):
    """Return ``(doc_id, n_features, weight, score, rank)`` for each row."""
    features = [hash_features(text, width, n_buckets) for _, text in rows]
    source_counts = Counter(bucket for _, buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket
        for text in target_texts
        for bucket in hash_features(text, width, n_buckets)[1]
    )
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    scored = []
    for (doc_id, _), (_, buckets) in zip(rows, features, strict=True):
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        id_hash = int(
            hashlib.sha256(
                f"{seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        scored.append(
            (
                doc_id,
                len(buckets),
                weight,
                weight
                + math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32))),
            )
        )
    eligible = [i for i, (n_words, _) in enumerate(features) if n_words >= min_words]
    eligible.sort(
        key=lambda i: (-scored[i][3], -math.inf if rows[i][0] is None else rows[i][0])
    )
    ranks = {
        i: rank
        for rank, i in enumerate(eligible[: percent * len(eligible) // 100], start=1)
    }
    return [(*row, ranks.get(i)) for i, row in enumerate(scored)]


def find_periodic_runs(tokens, min_words=24, min_repeats=3):
    """Return ``(start, period, length)`` for each periodic run in a list of words, trying every period."""
    codes = np.unique(np.array(tokens, object), return_inverse=True)[1]
    runs = {}
    for period in range(1, len(tokens) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        )
        spans = boundaries.reshape(-1, 2) + [0, period]
        for start, end in spans[
            np.diff(spans)[:, 0] >= max(min_words, min_repeats * period)
        ].tolist():
            runs.setdefault((start, end), period)
    return sorted((start, period, end - start) for (start, end), period in runs.items())


def collapsed(tokens, runs):
    dropped_positions = {
        i
        for start, period, length in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(tokens) if i not in dropped_positions)


def best_fit_loads(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    return sorted(loads)


def min_bin_count(sizes, capacity):
    states = {()}
    for size in sorted(sizes, reverse=True):
        candidates = (
            (*state[:i], load + size, *state[i + 1 :])
            for state in states
            for i, load in enumerate((*state, 0))
        )
        states = {
            tuple(sorted(loads)) for loads in candidates if max(loads) <= capacity
        }
    return min(map(len, states))


class KatzReferenceModel:
    """Katz back-off model over word tuples. The empty string is the end token and None is the unknown word."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(len(context) + 1):
                    self.followers[context[start:]][word] += 1
        self.spectra = defaultdict(Counter)
        for context, counts in self.followers.items():
            self.spectra[len(context)].update(counts.values())
        self.total = cache(
            lambda context: self.followers[context].total() + RESERVED_MASS
        )
        self.weight = cache(self._weight)

    def events(self, text):
        tokens = ["", *lowercase_words(text), ""]
        return [
            (tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def _discounted(self, context, count):
        n = self.spectra[len(context)]
        k = MAX_DISCOUNTED_COUNT
        if count > k or n[1] <= (k + 1) * n[k + 1]:
            return count
        cutoff_correction = (k + 1) * n[k + 1] / n[1]
        discount_ratio = (
            (count + 1) * n[count + 1] / (count * n[count]) - cutoff_correction
        ) / (1 - cutoff_correction)
        return count * discount_ratio if 0 < discount_ratio < 1 else count

    def _weight(self, context):
        seen_words = self.followers[context]
        leftover_mass = 1 - math.fsum(
            self.probability(context, word) for word in seen_words
        )
        return (
            leftover_mass
            / (
                1
                - math.fsum(self.probability(context[1:], word) for word in seen_words)
            )
            if context
            else leftover_mass
        )

    def probability(self, context, word):
        if count := self.followers[context][word]:
            return self._discounted(context, count) / self.total(context)
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def scores(self, text):
        """Return ``(n_tokens, n_known, base_score, score)`` for the text."""
        events = self.events(text)
        unigrams = self.followers[()]
        base_total = self.total(()) - RESERVED_MASS + 0.5 * (len(unigrams) + 1)
        return (
            len(events),
            sum(word in unigrams for _, word in events),
            sum(math.log10((unigrams[word] + 0.5) / base_total) for _, word in events),
            sum(math.log10(self.probability(*event)) for event in events),
        )
