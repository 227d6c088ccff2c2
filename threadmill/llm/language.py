"""Language identification by cross parsing (Ziv and Merhav, 1993).

A text is split into phrases, each the longest match in a language's sample text plus one character. Encoding a phrase
costs log2 of the sample length plus the bits for one literal, so the phrase count gives a cross-entropy estimate that
is comparable across samples of different sizes. The language with the lowest cross entropy is predicted.
"""

import unicodedata
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    isnotnull,
    lit,
    row_number,
)

from threadmill.llm.arrays import expand_counts, sizes_to_offsets, make_batched_text_udf
from threadmill.llm.corpus import text_bytes, deterministic_uniform, flatten_struct

UNDETERMINED = "und"

_LITERAL_BITS = 8
# Texts are split into lanes of this many characters and parsed in lockstep. Phrases never cross lane boundaries.
_LANE_CHARS = 512
_SLICE_BYTES = 1 << 21
_SPACE_CODE_POINT = ord(" ")
_MODEL_SCHEMA = (
    "lang string, length long, alphabet binary, labels binary, targets binary"
)


class SuffixAutomaton(NamedTuple):
    """The suffix automaton of a sample of ``length`` characters.

    A character's symbol is its 1-based index in the sorted ``alphabet``. A state is an offset into a shared transition
    table, and has a transition on a symbol if ``labels[state + symbol]`` equals that symbol. The start state is 0.
    """

    length: int
    alphabet: np.ndarray
    labels: np.ndarray
    targets: np.ndarray


def _fold(code_point: int) -> int:
    return (
        ord(chr(code_point).lower()[0])
        if unicodedata.category(chr(code_point))[0] in "LM"
        else _SPACE_CODE_POINT
    )


def _to_normalised_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated lowercase code points and per-text offsets, collapsing each run of non-letters to a space."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.int32)
    offsets = sizes_to_offsets([len(text) for text in texts])
    fold_table = np.bincount(code_points).astype(np.int32)
    distinct_code_points = np.flatnonzero(fold_table)
    fold_table[distinct_code_points] = [
        _fold(code_point) for code_point in distinct_code_points
    ]
    code_points = fold_table[code_points]
    keep_mask = np.ones(len(code_points) + 1, bool)
    keep_mask[1:-1] = (code_points[1:] != _SPACE_CODE_POINT) | (
        code_points[:-1] != _SPACE_CODE_POINT
    )
    keep_mask[offsets] = True
    keep_indices = np.flatnonzero(keep_mask[:-1])
    return code_points[keep_indices], np.searchsorted(keep_indices, offsets)


def _build_suffix_transitions(symbols: Sequence[int]) -> list[dict[int, int]]:
    """Build the per-state transitions of the suffix automaton, which matches every substring (Blumer et al., 1985)."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(transitions) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            suffix_links[last] = suffix_links[target] = clone = add_state(
                dict(transitions[target]), suffix_links[target], max_lengths[state] + 1
            )
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


def build_automaton(sample: str) -> SuffixAutomaton:
    """Build the suffix automaton of a sample text, compressing its sparse transition table by row displacement."""
    alphabet, symbols = np.unique(
        _to_normalised_code_points([sample])[0], return_inverse=True
    )
    transitions = _build_suffix_transitions((symbols + 1).tolist())
    offsets, offset, occupied_mask = [], 0, 0
    for row in transitions:
        row_mask = sum(1 << symbol for symbol in row)
        while occupied_mask & row_mask:
            offset = offset + 1
            occupied_mask = occupied_mask >> 1
        offsets.append(offset)
        offset = offset + 1
        occupied_mask = (occupied_mask | row_mask) >> 1
    labels, targets = np.zeros((2, offset + len(alphabet)), np.int32)
    for state, row in zip(offsets, transitions):
        for symbol, target in row.items():
            labels[state + symbol], targets[state + symbol] = symbol, offsets[target]
    return SuffixAutomaton(len(symbols), alphabet, labels, targets)


def count_phrases(
    texts: Sequence[str], automata: Sequence[SuffixAutomaton]
) -> tuple[np.ndarray, np.ndarray]:
    """Return phrase counts by text (row) and automaton (column), and the number of characters parsed per text."""
    code_points, offsets = _to_normalised_code_points(texts)
    text_indices, lane_indices = expand_counts(-(-np.diff(offsets) // _LANE_CHARS))
    lengths = np.minimum(
        np.diff(offsets)[text_indices] - lane_indices * _LANE_CHARS, _LANE_CHARS
    )
    valid_mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    lanes = np.zeros(valid_mask.shape, np.int32)
    lanes[valid_mask] = code_points
    steps = np.ascontiguousarray(lanes.T)
    valid_mask = np.ascontiguousarray(valid_mask.T)

    phrase_counts = np.zeros((len(texts), len(automata)))
    for column, (_, alphabet, labels, targets) in enumerate(automata):
        symbol_lookup = np.zeros(
            max(code_points.max(initial=0), alphabet.max(initial=0)) + 1, np.intp
        )
        symbol_lookup[alphabet] = np.arange(1, len(alphabet) + 1)
        states = np.zeros(len(text_indices), np.int32)
        is_phrase_start = np.empty(steps.shape, bool)
        for step, characters in enumerate(steps):
            np.equal(states, 0, out=is_phrase_start[step])
            symbols = symbol_lookup.take(characters)
            transition_indices = states + symbols
            states = targets.take(transition_indices) * (
                labels.take(transition_indices) == symbols
            )
        phrase_counts[:, column] = np.bincount(
            text_indices, (is_phrase_start & valid_mask).sum(axis=0), len(texts)
        )
    return phrase_counts, np.diff(offsets)


def _sample_text_evenly(texts: Sequence[str], char_budget: int) -> str:
    """Sample up to ``char_budget`` characters evenly across texts, redistributing the unused quota of short texts."""
    excerpts = []
    for index, text in enumerate(sorted(texts, key=lambda text: (len(text), text))):
        excerpt_length = min(len(text), char_budget // (len(texts) - index))
        start = (len(text) - excerpt_length) // 2
        excerpts.append(text[start : start + excerpt_length])
        char_budget -= excerpt_length
    return " ".join(excerpts)


def train_language_models(
    labelled_docs: DataFrame,
    sample_rows: int = 500,
    sample_chars: int = 100_000,
    max_languages: int = 200,
) -> dict[str, SuffixAutomaton]:
    """Train one suffix automaton per ``lang``, each in its own task.

    Each language is trained on up to ``sample_chars`` characters from up to ``sample_rows`` distinct texts, sampled
    by hash. An automaton uses about 30 bytes per character, so ``max_languages`` bounds the model size; exceeding it
    raises ``ValueError``. Rows with a null label or no letters are ignored.
    """
    valid_docs = labelled_docs.select("lang", "text").filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    counts = (
        valid_docs.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(counts) > max_languages:
        raise ValueError(f"there are more than {max_languages} different labels")
    if not counts:
        return {}

    n_texts = create_map(*(lit(value) for row in counts for value in row))[col("lang")]
    candidates = valid_docs.filter(
        deterministic_uniform("text") * n_texts < 2 * sample_rows
    ).distinct()
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(deterministic_uniform("text"))
    )
    sample = candidates.select(
        "lang", text_bytes().alias("text"), rank.alias("rank")
    ).filter(col("rank") <= sample_rows)

    def train_automaton(group: pa.Table) -> pa.Table:
        texts = [text.decode(errors="replace") for text in group["text"].to_pylist()]
        length, *tables = build_automaton(_sample_text_evenly(texts, sample_chars))
        columns = [
            group["lang"][:1],
            [length],
            *([table.tobytes()] for table in tables),
        ]
        return pa.table(columns, ["lang", *SuffixAutomaton._fields])

    return {
        lang: SuffixAutomaton(
            length, *(np.frombuffer(table, np.int32) for table in tables)
        )
        for lang, length, *tables in sample.groupBy("lang")
        .applyInArrow(train_automaton, _MODEL_SCHEMA)
        .collect()
    }


def identify_languages(
    docs: DataFrame, model: Mapping[str, SuffixAutomaton]
) -> DataFrame:
    """Predict the language of each full text, adding ``lang_pred``, ``score`` and ``bits_per_char`` (cross entropy).

    The score is the predicted language's share of the total likelihood implied by the code lengths. Ties resolve to
    the first language in code point order. If the text is null or has no letters, or the model is empty, the result
    is ``und`` with a score of 0. Only ``text`` is read, so other columns may be null and rows may be duplicated.
    Output columns overwrite input columns of the same name, and empty input produces empty output.
    """
    languages = np.array([*sorted(model), UNDETERMINED], object)
    automata = docs.sparkSession.sparkContext.broadcast(
        [tuple(model[lang]) for lang in languages[:-1]]
    )

    def predict_batch(raw_texts: list[bytes]) -> pa.Array:
        texts = [text.decode(errors="replace") for text in raw_texts]
        lang_indices = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        entropy = np.zeros(len(texts))
        if automata.value:
            valid_indices = [
                index for index, text in enumerate(texts) if any(map(str.isalpha, text))
            ]
            phrase_counts, char_counts = count_phrases(
                [texts[index] for index in valid_indices], automata.value
            )
            bits = phrase_counts * (
                np.log2([length + 1 for length, *_ in automata.value]) + _LITERAL_BITS
            )
            min_bits = bits.min(axis=1)
            lang_indices[valid_indices], entropy[valid_indices] = (
                bits.argmin(axis=1),
                min_bits / char_counts,
            )
            score[valid_indices] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        columns = [pa.array(languages[lang_indices], pa.string()), score, entropy]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_char"]
        )

    predict_udf = make_batched_text_udf(
        predict_batch,
        "lang_pred string, score double, bits_per_char double",
        _SLICE_BYTES,
    )
    return flatten_struct(docs, predict_udf(text_bytes()))
