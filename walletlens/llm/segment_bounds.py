"""Top-k integer inner product search within score bands, using segment statistics to prune candidate pairs.

For a segment of ``m`` components, x . y equals ``m`` times the product of the means plus the inner product of the two
residuals, whose magnitude is at most ``m`` times the product of the standard deviations. Summing over segments gives
lower and upper bounds on the score, and shorter segments give tighter bounds (Hwang et al., "A fast nearest neighbor
search algorithm by nonlinear embedding", 2012).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Segment size shrinks by this factor at each level, down to MIN_SEGMENT_SIZE.
REFINEMENT_FACTOR = 4
MIN_SEGMENT_SIZE = 2

# Widen every bound by this fraction of the product of the norms, which far exceeds any rounding error.
_TOLERANCE = 1e-9

# Start with a small batch of rows to tighten the bands' lower bounds early, then increase the batch size.
_FIRST_ROWS, _MOST_ROWS = 64, 2048
_COMPONENTS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class Summarised:
    """Integer vectors with per-level segment means and standard deviations, both scaled by sqrt(segment size)."""

    vectors: np.ndarray
    norms: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Summarised":
        """Compute segment statistics for each row, coarsest level first. A partial last segment is zero-padded."""
        num_vectors, dimension = vectors.shape
        norms = np.linalg.norm(vectors.astype(float), axis=1)
        levels = []
        segment_size = MIN_SEGMENT_SIZE
        while not levels or segment_size < dimension:
            padded = np.pad(
                vectors.astype(float), [(0, 0), (0, -dimension % segment_size)]
            )
            segments = padded.reshape(
                num_vectors, padded.shape[1] // segment_size, segment_size
            ) * np.sqrt(segment_size)
            levels.append(
                (
                    segments.mean(axis=2),
                    np.column_stack(
                        [segments.std(axis=2), np.sqrt(_TOLERANCE) * norms]
                    ),
                )
            )
            segment_size *= REFINEMENT_FACTOR
        return cls(vectors, norms, levels[::-1])

    def __len__(self) -> int:
        return len(self.vectors)

    def __getitem__(self, part: slice) -> "Summarised":
        levels = [(means[part], deviations[part]) for means, deviations in self.levels]
        return Summarised(self.vectors[part], self.norms[part], levels)


def pairs_within_bounds(
    anchors: Summarised,
    rows: Summarised,
    allowed: np.ndarray,
    min_scores: np.ndarray,
    max_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``allowed`` pairs whose score bounds overlap their anchor's score range at every level.

    Each level evaluates only the anchors and rows that still have a candidate pair after the coarser levels.
    """
    anchor_idx = np.arange(len(anchors))
    row_idx = np.arange(len(rows))
    for (anchor_means, anchor_deviations), (row_means, row_deviations) in zip(
        anchors.levels, rows.levels
    ):
        active_anchors = allowed.any(axis=1)
        active_rows = allowed.any(axis=0)
        anchor_idx = anchor_idx[active_anchors]
        row_idx = row_idx[active_rows]
        allowed = allowed[active_anchors].compress(active_rows, axis=1)
        estimates = anchor_means[anchor_idx] @ row_means[row_idx].T
        margins = anchor_deviations[anchor_idx] @ row_deviations[row_idx].T
        allowed &= (estimates + margins >= min_scores[anchor_idx, None]) & (
            estimates - margins <= max_scores[anchor_idx, None]
        )
    anchor_positions, row_positions = np.nonzero(allowed)
    return anchor_idx[anchor_positions], row_idx[row_positions]


def top_k_per_band(
    anchors: Summarised,
    rows: Summarised,
    allowed: np.ndarray,
    min_scores: np.ndarray,
    max_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, band, row and score of the top ``k`` pairs in each band, breaking ties by lowest row index.

    ``min_scores`` and ``max_scores`` are inclusive, with one row per anchor and one column per band. Once a band has
    ``k`` results, its minimum is raised above its lowest score. Pairs whose score could overflow a long are skipped.
    """
    min_scores, num_bands = min_scores.copy(), min_scores.shape[1]
    top_k, start = np.empty((3, 0), np.int64), 0
    while start < len(rows):
        batch = slice(start, start + int(np.clip(start, _FIRST_ROWS, _MOST_ROWS)))
        is_active = min_scores <= max_scores
        anchor_min = np.where(is_active, min_scores, np.inf).min(axis=1)
        anchor_max = np.where(is_active, max_scores, -np.inf).max(axis=1)
        anchor_idx, row_idx = pairs_within_bounds(
            anchors, rows[batch], allowed[:, batch], anchor_min, anchor_max
        )
        fits_int64 = anchors.norms[anchor_idx] * rows.norms[
            start + row_idx
        ] < 2.0**63 * (1 - _TOLERANCE)
        anchor_idx = anchor_idx[fits_int64]
        row_idx = start + row_idx[fits_int64]

        scores = _exact_scores(anchors.vectors, rows.vectors, anchor_idx, row_idx)
        pair_idx, band_idx = np.nonzero(
            (scores[:, None] >= min_scores[anchor_idx])
            & (scores[:, None] <= max_scores[anchor_idx])
        )
        candidates = np.hstack(
            [
                top_k,
                [
                    anchor_idx[pair_idx] * num_bands + band_idx,
                    row_idx[pair_idx],
                    scores[pair_idx],
                ],
            ]
        )
        candidates = candidates[
            :, np.lexsort((candidates[1], -candidates[2], candidates[0]))
        ]
        ranks = np.arange(candidates.shape[1]) - np.searchsorted(
            candidates[0], candidates[0]
        )
        top_k = candidates[:, ranks < k]
        kth_best = candidates[:, ranks == k - 1]
        min_scores.flat[kth_best[0]] = kth_best[2] + 1
        start = batch.stop
    return top_k[0] // num_bands, top_k[0] % num_bands, top_k[1], top_k[2]


def _exact_scores(
    anchors: np.ndarray, rows: np.ndarray, anchor_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(anchor_idx), np.int64)
    for start, end in pairwise(
        [
            *range(
                0, len(anchor_idx), 1 + _COMPONENTS_PER_BATCH // (1 + rows.shape[1])
            ),
            len(anchor_idx),
        ]
    ):
        scores[start:end] = np.einsum(
            "ij,ij->i", anchors[anchor_idx[start:end]], rows[row_idx[start:end]]
        )
    return scores
