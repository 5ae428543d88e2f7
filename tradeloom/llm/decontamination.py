"""Detect exact and approximate matches of benchmark items in documents using q-gram filtering and banded alignment.

By the q-gram lemma, a match of an ``m``-character probe with at most ``k`` edits preserves at least
``m + 1 - q (k + 1)`` of its q-grams, all on ``k + 1`` adjacent diagonals. Shared q-grams are counted in overlapping
diagonal bands, and only bands that reach this threshold are aligned. The filter has no false negatives. See Rasmussen,
Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given length" (2006). Items too short
for the filter use exact matching.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
)

from tradeloom.llm.arrays import (
    ALPHANUMERIC,
    RaggedArray,
    run_start_mask,
    code_points,
    ngram_buckets,
    concat_ranges,
    slice_by_weight,
    split_words,
)
from tradeloom.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_key_exprs,
    join_doc_results,
    sanitize_text,
)
from tradeloom.llm.tasks import (
    iter_blocks,
    broadcast_object,
    stage,
    stage_sequentially,
    make_text_udf,
    text_slices,
)

PROBES_PER_PASS = 20_000

_LEAKS_SCHEMA = "doc_id long, text_tag long, item_id long, edits int, evidence boolean"
_HITS_AT_ONCE = 2**20
_STRETCHES_AT_ONCE = 2**18
_ALIGNMENT_BATCH_SIZE = 2048
# Windows within a band are aligned coarse to fine. The final stride covers all remaining candidates.
_STRIDES = (128, 16, 1)
_MAX_TABLE_BITS = 24
# Unicode character name prefixes for scripts that do not separate words with spaces.
_UNSPACED_SCRIPTS = (
    "CJK",
    "IDEOGRAPHIC",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
    "TIBETAN",
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching benchmark items. Matching is case-insensitive and treats ASCII punctuation as whitespace.

    An item matches if it appears in full with at most ``error_rate`` edits per character. An item longer than
    ``probe_chars`` also matches if any window of that length does, at any offset. An item shorter than ``min_chars``
    must match exactly, starting and ending on word boundaries.

    All matches are reported, but short items can match by chance, so only items of at least ``evidence_chars``
    characters mark a text as contaminated. This defaults to ``min_chars``; set it to 1 to count every match.
    """

    error_rate: float = 0.1
    gram: int = 8
    probe_chars: int = 160
    min_chars: int = 32
    evidence_chars: int | None = None

    def __post_init__(self) -> None:
        lengths = np.arange(self.min_chars, self.section_chars + 1)
        if self.min_chars > self.probe_chars or self.intact_grams(lengths).min() < 1:
            raise ValueError(
                "so many edits could break every q-gram of a probe; use a shorter gram"
            )
        if not self.is_evidence(np.array(self.probe_chars)):
            raise ValueError("evidence_chars must not exceed probe_chars")

    @property
    def section_chars(self) -> int:
        """The item length at or above which a full match implies that at least one window matches."""
        allowed_edits = self.probe_chars * self.error_rate
        min_failing_edits = int(self.edit_budget(np.array(self.probe_chars))) + 1
        return self.probe_chars * max(
            math.ceil(allowed_edits / (min_failing_edits - allowed_edits)), 2
        )

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        return (lengths * self.error_rate + 1e-9).astype(np.int64)

    def intact_grams(self, lengths: np.ndarray) -> np.ndarray:
        return lengths + 1 - self.gram * (self.edit_budget(lengths) + 1)

    def is_evidence(self, lengths: np.ndarray) -> np.ndarray:
        return lengths >= (
            self.min_chars if self.evidence_chars is None else self.evidence_chars
        )


DEFAULT_MATCH_CONFIG = MatchConfig()


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    matching: MatchConfig = DEFAULT_MATCH_CONFIG,
    probes_per_pass: int = PROBES_PER_PASS,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of the items found in each full text, sorted by edit distance.

    The edit distance is that of the item's best matching window, or of the full item if no window matches. A text is
    contaminated if any matched item is long enough to count as evidence under ``matching``.

    Existing columns with these names are overwritten. Null and empty texts are never flagged, and null and empty items
    never match. Null ids are reported like any other id. Duplicate documents are each flagged, and duplicate items are
    listed once. If either table is empty, nothing is flagged. The benchmark is broadcast in batches of
    ``probes_per_pass`` probes (fewer for long probes), with one corpus scan per batch. Batching bounds memory use and
    does not affect the result.
    """
    spark = docs.sparkSession
    probes_udf = make_text_udf(partial(_build_probes, matching), "array<string>")
    probes = benchmark.select(
        col("item_id").cast("long"),
        explode(probes_udf(sanitize_text("text"))).alias("probe"),
    )
    texts = docs.select(*doc_key_exprs(), sanitize_text("text").alias("text"))
    indexes = (
        _build_indexes(block[rows], matching)
        for block in iter_blocks(probes.distinct(), probes.columns, probes_per_pass)
        for rows in slice_by_weight(
            pc.utf8_length(block["probe"]).to_numpy(),
            2 * matching.probe_chars * probes_per_pass,
        )
    )
    passes = (
        texts.mapInArrow(
            partial(_search_indexes, broadcast_object(spark, index)), _LEAKS_SCHEMA
        )
        for index in indexes
    )
    leaks = stage_sequentially(spark, passes, _LEAKS_SCHEMA)
    evidence = bool_or("evidence").alias("evidence")
    best_matches = leaks.groupBy(*DOC_KEY_COLUMNS, "item_id").agg(
        F.min("edits").alias("edits"), evidence
    )
    sorted_leaks = sort_array(collect_list(struct("edits", "item_id"))).alias("leaks")
    joined, result_col = join_doc_results(
        docs,
        stage(best_matches.groupBy(*DOC_KEY_COLUMNS).agg(sorted_leaks, evidence)),
        "left",
    )
    columns = {
        "contaminated": coalesce(col(result_col)["evidence"], lit(False)),
        "leaks": coalesce(col(result_col)["leaks"], array()),
    }
    return joined.withColumns(columns).drop(result_col)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Reduce each text to its lowercased words, each followed by a single space."""
    words, offsets = split_words(
        RaggedArray.of_texts(pc.utf8_lower(texts)), ALPHANUMERIC
    )
    return RaggedArray(words.values, words.offsets[offsets]).to_strings()


def _build_probes(matching: MatchConfig, items: pa.Array) -> pa.Array:
    """Return one probe per item or, for items longer than ``section_chars``, sections that cover every window."""
    size = matching.section_chars

    def split_item(item: str) -> list[str]:
        last_start = max(len(item) - size, 0)
        starts = (
            [*range(0, last_start, size - matching.probe_chars + 1), last_start]
            if item
            else []
        )
        return [item[start : start + size] for start in starts]

    return pa.array(
        [split_item(item.rstrip(" ")) for item in _normalize_texts(items).to_pylist()],
        pa.list_(pa.string()),
    )


class QGramIndex:
    """Inverted index of the q-gram positions in a block of probes. Hash collisions only add extra candidates."""

    def __init__(self, block: pa.Table, matching: MatchConfig):
        self.item_ids = block["item_id"].combine_chunks()
        self._matching = matching
        self._probes = code_points(block["probe"].combine_chunks())
        self._lengths = lengths = self._probes.lengths
        self.evidence = matching.is_evidence(lengths)
        self._stretch = np.minimum(lengths, matching.probe_chars)
        self._longest = int(lengths.max())
        # Diagonals are binned by ``_step``, so a window's ``k + 1`` adjacent diagonals span at most two bins.
        self._step = max(int(matching.edit_budget(self._stretch).max()), 1)
        self._margin = (
            self._longest
            + 2 * int(matching.edit_budget(lengths).max())
            + 4 * self._step
        )

        gram_counts = lengths - matching.gram + 1
        self._bits = min(int(gram_counts.sum()).bit_length() + 4, _MAX_TABLE_BITS)
        slots = self._slots(self._probes.values)[
            concat_ranges(self._probes.offsets[:-1], gram_counts)
        ]
        order = np.argsort(slots)
        self._probe = np.repeat(
            np.arange(len(gram_counts), dtype=np.int32), gram_counts
        )[order]
        self._place = concat_ranges(0, gram_counts).astype(np.int32)[order]
        self._first = np.zeros(2**self._bits + 1, np.int32)
        np.add.at(self._first, slots + 1, 1)
        self._used = self._first[1:] > 0
        np.cumsum(self._first, dtype=np.int32, out=self._first)

    def matches(
        self, column: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (row, probe, edit distance) arrays for the matches in these texts. May yield duplicate matches."""
        texts = code_points(_normalize_texts(column))
        # Concatenate the texts with enough zero padding that no band overlaps two of them.
        ends = texts.offsets[1:] + self._margin * np.arange(1, len(texts) + 1)
        buffer = np.zeros(ends[-1] + self._margin, np.uint32)
        for row, end in enumerate(ends):
            buffer[end - len(texts[row]) : end] = texts[row]
        bins_per_probe = (len(buffer) + self._margin) // self._step
        for hits in self._hits(buffer, bins_per_probe):
            matched_pairs = []
            for lengths, bands in self._candidate_bands(hits, bins_per_probe):
                probe = bands // bins_per_probe
                diagonal = bands % bins_per_probe * self._step
                row = np.searchsorted(ends, diagonal, "right")
                pair_id = probe * len(texts) + row
                # Skip matched pairs: a full probe never has a lower edit distance than its windows.
                pending = np.flatnonzero(~np.isin(pair_id, matched_pairs))
                for batch in slice_by_weight(
                    (self._lengths - lengths + 1)[probe[pending]], _STRETCHES_AT_ONCE
                ):
                    idx = pending[batch]
                    length = lengths[probe[idx]]
                    edits = self._closest(
                        buffer,
                        hits,
                        bands[idx],
                        pair_id[idx],
                        probe[idx],
                        diagonal[idx],
                        length,
                    )
                    is_match = edits <= self._matching.edit_budget(length)
                    matched_pairs.extend(pair_id[idx[is_match]])
                    yield row[idx[is_match]], probe[idx[is_match]], edits[is_match]

    def _slots(self, characters: np.ndarray) -> np.ndarray:
        return ngram_buckets(characters, self._matching.gram, self._bits)

    def _band_cells(self, lengths: np.ndarray) -> np.ndarray:
        """Return the number of diagonal bins that the q-grams of a match of each length can span."""
        return (self._matching.edit_budget(lengths) + self._step - 1) // self._step + 1

    def _hits(self, buffer: np.ndarray, bins_per_probe: int) -> Iterator[np.ndarray]:
        """Yield batches of q-gram hits as sorted (probe, bin, probe offset) keys. Each match fits within one batch."""
        slots = self._slots(buffer)
        positions = np.flatnonzero(self._used[slots])
        positions = positions[buffer.take(positions) > 0]
        posting_starts = self._first.take(slots[positions])
        counts = self._first.take(slots[positions] + 1) - posting_starts
        for batch in slice_by_weight(counts, _HITS_AT_ONCE):
            batch = slice(
                batch.start,
                np.searchsorted(positions, positions[batch.stop - 1] + self._margin),
            )
            postings = concat_ranges(posting_starts[batch], counts[batch])
            probe_offsets = self._place.take(postings)
            bins = (
                np.repeat(positions[batch], counts[batch]) - probe_offsets
            ) // self._step
            bins += self._probe.take(postings).astype(np.int64) * bins_per_probe
            yield np.sort(bins * self._longest + probe_offsets)

    def _candidate_bands(
        self, hits: np.ndarray, bins_per_probe: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the lengths and the first bin of each band passing the q-gram filter, for windows then full probes."""
        bins = np.append(hits // self._longest, np.iinfo(np.int64).max)
        run_starts = np.flatnonzero(run_start_mask(bins[:-1]))
        bands = bins.take(run_starts)
        probe = bands // bins_per_probe
        for lengths, eligible in (
            (self._stretch, True),
            (self._lengths, self._lengths > self._stretch),
        ):
            threshold_bin = bins.take(
                run_starts + (self._matching.intact_grams(lengths) - 1).take(probe),
                mode="clip",
            )
            yield lengths, bands[
                threshold_bin - bands
                < np.where(eligible, self._band_cells(lengths), 0).take(probe)
            ]

    def _closest(
        self,
        buffer: np.ndarray,
        hits: np.ndarray,
        bands: np.ndarray,
        pair_id: np.ndarray,
        probe: np.ndarray,
        diagonal: np.ndarray,
        length: np.ndarray,
    ) -> np.ndarray:
        """Return an edit distance per band. Within the budget, a (text, probe) pair's minimum is its best window's.

        Every window of the given length is aligned unless a lower bound shows that it cannot beat the best so far.
        The bounds hold because an edit destroys at most q q-grams, and shifting a window by one character saves at
        most one edit.
        """
        q = self._matching.gram
        window_counts = self._lengths[probe] - length + 1
        band = np.repeat(np.arange(len(bands)), window_counts)
        start = concat_ranges(0, window_counts)
        gram_counts = length[band] - q + 1
        bin_counts = self._band_cells(length)[band]
        missing_grams = gram_counts.copy()
        for i in range(bin_counts.max()):
            key = (bands[band] + i) * self._longest + start
            missing_grams -= np.where(
                i < bin_counts,
                np.searchsorted(hits, key + gram_counts) - np.searchsorted(hits, key),
                0,
            )
        lower_bound = np.maximum(missing_grams + q - 1, 0) // q

        edits = self._matching.edit_budget(length).astype(np.int32) + 1
        is_pair_start = run_start_mask(pair_id)
        for stride in _STRIDES:
            best_edits = np.minimum.reduceat(edits, np.flatnonzero(is_pair_start))[
                np.cumsum(is_pair_start) - 1
            ]
            can_improve = lower_bound < best_edits[band]
            band = band[can_improve]
            start = start[can_improve]
            lower_bound = lower_bound[can_improve]
            if not len(band):
                break
            is_sampled = concat_ranges(0, np.bincount(band)) % stride == 0
            sampled_band = band[is_sampled]
            sampled_start = start[is_sampled]
            costs = np.empty(len(sampled_band), np.int32)
            for offset in range(0, len(sampled_band), _ALIGNMENT_BATCH_SIZE):
                batch = slice(offset, offset + _ALIGNMENT_BATCH_SIZE)
                idx = sampled_band[batch]
                costs[batch] = self._align(
                    buffer, probe[idx], diagonal[idx], sampled_start[batch], length[idx]
                )
            np.minimum.at(edits, sampled_band, costs)
            prev_sample = np.cumsum(is_sampled) - 1
            for neighbour in (
                prev_sample,
                np.minimum(prev_sample + 1, len(sampled_band) - 1),
            ):
                bound = costs[neighbour] - np.abs(start - sampled_start[neighbour])
                np.maximum(
                    lower_bound,
                    bound,
                    out=lower_bound,
                    where=sampled_band[neighbour] == band,
                )
        return edits

    def _align(
        self,
        buffer: np.ndarray,
        probe: np.ndarray,
        diagonal: np.ndarray,
        start: np.ndarray,
        length: np.ndarray,
    ) -> np.ndarray:
        """Return each window's minimum edit distance to any substring within the edit budget of its band's first bin."""
        max_length = int(length.max())
        budget = int(self._matching.edit_budget(length).max())
        width = self._step + 2 * budget
        rows = np.arange(max_length + width)[:, None]
        text = buffer.take(diagonal + start - budget + rows, mode="clip")
        pattern = self._probes.values.take(
            self._probes.offsets[probe] + start + rows[:max_length], mode="clip"
        )
        dtype = np.min_scalar_type(max_length + width)
        costs = np.zeros((width, len(probe)), dtype)
        min_costs = np.empty((max_length, len(probe)), dtype)
        gaps = [2**bit for bit in range((width - 1).bit_length())]
        last_rows = set((length - 1).tolist())
        for row in range(max_length):
            next_costs = costs + (text[row : row + width] != pattern[row])
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            for gap in gaps:
                np.minimum(
                    next_costs[gap:], next_costs[:-gap] + gap, out=next_costs[gap:]
                )
            costs = next_costs
            if row in last_rows:
                min_costs[row] = costs.min(axis=0)
        return min_costs[length - 1, np.arange(len(probe))]


class PhraseIndex:
    """Exact-match index for a block of short probes, backed by an Aho-Corasick automaton."""

    def __init__(self, block: pa.Table, matching: MatchConfig):
        self.item_ids = block["item_id"].combine_chunks()
        self.evidence = matching.is_evidence(pc.utf8_length(block["probe"]).to_numpy())
        self._automaton = ahocorasick.Automaton()
        self._probes_of = {}
        for probe, phrase in enumerate(block["probe"].to_pylist()):
            self._probes_of.setdefault(phrase, []).append(probe)
            self._automaton.add_word(phrase, phrase)
        self._automaton.make_automaton()

    def matches(
        self, column: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (row, probe, edit distance) arrays for the matches in these texts. The distance is always zero."""
        for row, text in enumerate(_normalize_texts(column).to_pylist()):
            phrases = set()
            for last_index, phrase in self._automaton.iter(text):
                end = last_index + 1
                if (
                    phrase not in phrases
                    and _is_word_boundary(text, end - len(phrase))
                    and _is_word_boundary(text, end)
                ):
                    phrases.add(phrase)
            if probes := [
                probe for phrase in phrases for probe in self._probes_of[phrase]
            ]:
                yield np.full(len(probes), row), np.array(probes), np.zeros(
                    len(probes), np.int32
                )


def _is_word_boundary(text: str, at: int) -> bool:
    """Return whether there is a word boundary just before index ``at``. Always true in scripts without spaces."""
    return at == 0 or any(
        unicodedata.category(character)[0] not in "LMN"
        or unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
        for character in text[at - 1 : at + 1]
    )


def _build_indexes(
    block: pa.Table, matching: MatchConfig
) -> list[QGramIndex | PhraseIndex]:
    is_short = pc.utf8_length(block["probe"]).to_numpy() < matching.min_chars
    index_specs = (QGramIndex, ~is_short), (PhraseIndex, is_short)
    return [
        index_cls(block.filter(mask), matching)
        for index_cls, mask in index_specs
        if mask.any()
    ]


def _search_indexes(
    indexes: Broadcast[list[QGramIndex | PhraseIndex]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"])
    ):
        for index in indexes.value:
            for row, probe, edits in index.matches(docs["text"]):
                match_columns = {
                    "item_id": index.item_ids.take(probe),
                    "edits": edits,
                    "evidence": index.evidence[probe],
                }
                yield pa.record_batch(
                    {name: docs[name].take(row) for name in DOC_KEY_COLUMNS}
                    | match_columns
                )
