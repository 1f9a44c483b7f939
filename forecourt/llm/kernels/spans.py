"""Convert between span-annotated texts and the tagger's windows of symbols and BIO tags.

Tag 0 is outside any span. Kind ``k`` begins a span with tag ``2k + 1`` and continues it with ``2k + 2``.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np

from forecourt.llm.kernels.buffers import lengths_to_offsets, expand_runs
from forecourt.llm.kernels.patterns import Span, is_valid_match
from forecourt.llm.kernels.tagger import N_SYMBOLS, Network

WINDOW, OVERLAP = 512, 96

_WINDOW_BATCH_SIZE = 512
_PADDING = ord(" ")

# Normalize input to lowercase ASCII: digits map to 0, control characters to spaces, and DEL and non-ASCII to x.
_SYMBOL_TABLE = np.frombuffer(bytes(range(N_SYMBOLS)).lower(), np.uint8).copy()
_SYMBOL_TABLE[: ord(" ")], _SYMBOL_TABLE[ord("0") : ord("9") + 1], _SYMBOL_TABLE[-1] = (
    _PADDING,
    ord("0"),
    ord("x"),
)


def to_symbols(text: str) -> np.ndarray:
    """Encode a text as one normalized symbol per code point."""
    return _SYMBOL_TABLE.take(
        np.frombuffer(text.encode("utf-32-le"), np.int32), mode="clip"
    )


def sample_training_windows(
    text: str,
    spans: Sequence[Span],
    kinds: Sequence[str],
    length: int,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield symbols and tags for one window around each span, plus one at a random position."""
    symbols = np.pad(to_symbols(text), (0, length), constant_values=_PADDING)
    tags = np.zeros_like(symbols)
    for kind, start, end in spans:
        tags[start:end] = 2 * kinds.index(kind) + 2
        tags[start] -= 1
    window_starts = (
        max(0, span.start - rng.integers(max(1, length - span.end + span.start)))
        for span in spans
    )
    for start in (*window_starts, rng.integers(max(1, len(text) - length // 2))):
        yield symbols[start : start + length], tags[start : start + length]


def tag_texts(
    network: Network, kinds: Sequence[str], texts: Sequence[str], min_margin: float
) -> list[list[Span]]:
    """Tag each text using overlapping sliding windows and reconcile the predicted spans per text.

    A span is kept only if its log-odds against no span are at least ``min_margin`` and it passes validation.
    """
    lengths = np.array([len(text) for text in texts])
    all_windows = np.lib.stride_tricks.sliding_window_view(
        to_symbols("".join(texts) + " " * WINDOW), WINDOW
    )
    text_indices, window_indices = expand_runs(
        np.maximum(lengths - OVERLAP - 1, 0) // (WINDOW - OVERLAP) + 1
    )
    text_starts = lengths_to_offsets(lengths)
    window_starts = window_indices * (WINDOW - OVERLAP)

    candidates: list[list[tuple[Span, float]]] = [[] for _ in texts]
    for batch in np.array_split(
        np.arange(len(text_indices)), len(text_indices) // _WINDOW_BATCH_SIZE + 1
    ):
        text, start = text_indices[batch], window_starts[batch]
        n_remaining = lengths[text] - start
        windows = np.where(
            np.arange(WINDOW) < n_remaining[:, None],
            all_windows[text_starts[text] + start],
            _PADDING,
        )
        tagged_windows, tags, margins = network.decode(windows.T.copy())
        for window, window_tags, window_margins in zip(
            tagged_windows, tags.T, margins.T, strict=True
        ):
            scored_spans = _tags_to_spans(
                window_tags[: n_remaining[window]],
                window_margins,
                kinds,
                int(start[window]),
            )
            candidates[text[window]] += (
                candidate for candidate in scored_spans if candidate[1] >= min_margin
            )
    return [
        [
            span
            for span in reconcile_spans(scored_spans)
            if is_valid_match(span.kind, text[span.start : span.end])
        ]
        for text, scored_spans in zip(texts, candidates, strict=True)
    ]


def reconcile_spans(candidates: Sequence[tuple[Span, float]]) -> list[Span]:
    """Resolve the weighted candidates from all windows of a text into non-overlapping spans.

    Overlapping spans of the same kind are merged, as they cover one entity that a window boundary may have truncated.
    Conflicts between kinds are resolved by weighted interval scheduling, which maximizes the total weight.
    """
    merged: list[tuple[Span, float]] = []
    for span, weight in sorted(candidates):
        if (
            merged
            and merged[-1][0].kind == span.kind
            and span.start < merged[-1][0].end
        ):
            prev_span, prev_weight = merged.pop()
            span, weight = prev_span._replace(end=max(prev_span.end, span.end)), max(
                prev_weight, weight
            )
        merged.append((span, weight))
    merged.sort(key=lambda candidate: candidate[0].end)

    ends = [span.end for span, _ in merged]
    best_weights = [0.0]
    for span, weight in merged:
        best_weights.append(
            max(best_weights[-1], best_weights[bisect_right(ends, span.start)] + weight)
        )
    selected, n_remaining = [], len(merged)
    while n_remaining:
        if best_weights[n_remaining] == best_weights[n_remaining - 1]:
            n_remaining -= 1
        else:
            selected.append(merged[n_remaining - 1][0])
            n_remaining = bisect_right(ends, selected[-1].start)
    return selected[::-1]


def _tags_to_spans(
    tags: np.ndarray, margins: np.ndarray, kinds: Sequence[str], offset: int
) -> Iterator[tuple[Span, float]]:
    kind_ids = (tags + 1) // 2
    starts = np.flatnonzero(
        (np.diff(kind_ids, prepend=-1) != 0) | (tags % 2 == 1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(tags)], strict=False):
        if kind_ids[start]:
            yield Span(kinds[kind_ids[start] - 1], offset + start, offset + end), float(
                margins[start:end].sum()
            )
