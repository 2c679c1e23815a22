"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016)."""

import math
from dataclasses import dataclass

import numpy as np

_WORDS_PER_BLOCK = 256
_FILTERS_PER_CODE = 3
# Low-dimensional vectors are embedded in a larger space, where caps of a given volume span a wider angle.
_MIN_WIDTH = 64
_TRIAL_PAIRS = 2000


@dataclass(frozen=True)
class ProductCode:
    """Filter directions formed by the Cartesian product of random codewords, one per coordinate block."""

    rotation: np.ndarray
    words: np.ndarray
    threshold: float

    @classmethod
    def draw(
        cls, dimension: int, blocks: int, rng: np.random.Generator
    ) -> "ProductCode":
        """Sample a random code, with caps sized so that a unit vector lies in three of them on average."""
        block_width = math.ceil(max(dimension, _MIN_WIDTH) / blocks)
        rotation = np.linalg.qr(rng.standard_normal((blocks * block_width, dimension)))[
            0
        ]
        codewords = rng.standard_normal((blocks, block_width, _WORDS_PER_BLOCK))
        codewords /= np.linalg.norm(codewords, axis=1, keepdims=True) * math.sqrt(
            blocks
        )
        cap_volume = _FILTERS_PER_CODE / _WORDS_PER_BLOCK**blocks
        return cls(
            rotation.T, codewords, _cap_threshold(blocks * block_width, cap_volume)
        )

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row, direction) index pairs whose inner product is at least the threshold.

        A codeword prefix is pruned once the best codewords of the remaining blocks cannot bring it up
        to the threshold. The cost therefore scales with the output size, not the size of the code.
        """
        blocks, block_width, _ = self.words.shape
        scores = (unit_vectors @ self.rotation).reshape(
            -1, blocks, block_width
        ).swapaxes(0, 1) @ self.words
        max_scores = scores.max(axis=2)
        rows = np.arange(len(unit_vectors))
        directions = np.zeros(len(unit_vectors), np.int64)
        slack = max_scores.sum(axis=0) - self.threshold
        for block_scores, block_max in zip(scores, max_scores):
            required_scores = block_max[rows] - slack
            prefix_idx, word_idx = np.nonzero(
                block_scores[rows] >= required_scores[:, None]
            )
            rows = rows[prefix_idx]
            directions = directions[prefix_idx] * _WORDS_PER_BLOCK + word_idx
            slack = block_scores[rows, word_idx] - required_scores[prefix_idx]
        return rows, directions


def draw_codes(
    dimension: int, cosine: float, recall: float, blocks: int, seed: int
) -> list[ProductCode]:
    """Sample enough independent codes for a pair at ``cosine`` to share a filter with probability ``recall``."""
    rng = np.random.default_rng([seed, dimension])
    miss_rate = 1 - _estimate_collision_rate(
        max(dimension, _MIN_WIDTH), cosine, blocks, rng
    )
    n_codes = math.ceil(math.log(1 - recall) / math.log(miss_rate))
    return [ProductCode.draw(dimension, blocks, rng) for _ in range(n_codes)]


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding intermediate overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cap_threshold(width: int, volume: float) -> float:
    """Return the inner product threshold of a cap covering the fraction ``volume`` of the unit sphere."""
    heights = np.linspace(1, -1, 20_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((width - 3) / 2))
    return float(
        heights[np.searchsorted(cumulative_area, volume * cumulative_area[-1])]
    )


def _estimate_collision_rate(
    width: int, cosine: float, blocks: int, rng: np.random.Generator
) -> float:
    """Estimate the probability that a random pair at exactly ``cosine`` shares a filter in a single code.

    Every code applies a random rotation, so the rate is independent of the data distribution.
    """
    left, orthogonal = normalize_rows(
        rng.standard_normal((2 * _TRIAL_PAIRS, width))
    ).reshape(2, -1, width)
    orthogonal = normalize_rows(
        orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
    )
    right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
    code = ProductCode.draw(width, blocks, rng)
    posting_keys = [
        directions * _TRIAL_PAIRS + rows
        for rows, directions in map(code.decode, (left, right))
    ]
    n_collisions = len(np.unique(np.intersect1d(*posting_keys) % _TRIAL_PAIRS))
    if not n_collisions:
        raise ValueError(
            f"Codes of {blocks} blocks are too selective for a cosine of {cosine}"
        )
    return n_collisions / (_TRIAL_PAIRS + 1)
