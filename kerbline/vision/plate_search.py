"""Sliding-window search for the cell sequence in a photo that best matches a licence plate."""

import string
from collections.abc import Mapping, Sequence

import numpy as np

from kerbline.vision.images import decode_image_cells, find_nearest_templates

HYPHEN = "-"

# The symbols of a layout such as "AAA-9999", and the characters that each one allows.
LETTER = "A"
DIGIT = "9"
SEPARATOR = "-"
BLANK = " "
_ALLOWED_CHARS = {
    LETTER: string.ascii_uppercase,
    DIGIT: string.digits,
    SEPARATOR: HYPHEN + BLANK,
    BLANK: BLANK,
}

# Maximum extra mismatched pixels allowed for a layout match, relative to an unconstrained match.
_MAX_EXTRA_PIXELS = 10


class PlateSearch:
    """Slides each layout, padded with a blank on both sides, along every cell row in a photo batch.

    Digit positions are matched only against digits, which disambiguates similar glyphs such as
    O and 0. The result for each image is the best-matching plate, an empty string if there is no
    match, or None if the image cannot be decoded.
    """

    def __init__(self, templates: Mapping[str, int], layouts: Sequence[str]):
        templates_by_char = {**templates, BLANK: 0}
        self._characters = {
            s: [c for c in chars if c in templates_by_char]
            for s, chars in _ALLOWED_CHARS.items()
        }
        self._templates = {
            symbol: np.array([templates_by_char[c] for c in characters], np.int64).view(
                np.uint64
            )
            for symbol, characters in self._characters.items()
        }
        self._layouts = [BLANK + layout + BLANK for layout in layouts]
        self._margin = max(map(len, self._layouts), default=1)

    def __call__(self, images: list[bytes]) -> list[str | None]:
        grids = [decode_image_cells(image) for image in images]
        strips = [self._as_strip(grid) for grid in grids if grid is not None]
        plates = iter(
            self._search(strips) if strips and self._layouts else [""] * len(strips)
        )
        return [None if grid is None else next(plates) for grid in grids]

    def _as_strip(self, grid: np.ndarray) -> np.ndarray:
        """Flatten the grid, padding each row with blanks so that no layout spans two rows."""
        strip = np.zeros((len(grid), 1 + grid.shape[1] + self._margin), np.uint64)
        strip[:, 1 : -self._margin] = grid
        return strip.ravel()

    def _search(self, strips: list[np.ndarray]) -> list[str]:
        cells = np.concatenate(strips)
        matches = {
            s: find_nearest_templates(cells, t) for s, t in self._templates.items()
        }
        min_distances = np.minimum.reduce(
            [distances for _, distances in matches.values()]
        )
        penalties = {
            s: (distances - min_distances).astype(np.int16)
            for s, (_, distances) in matches.items()
        }
        costs = np.column_stack(
            [
                sum(
                    np.roll(penalties[symbol], -offset)
                    for offset, symbol in enumerate(layout)
                )
                for layout in self._layouts
            ]
        )
        plates, strip_offset = [], 0
        for strip in strips:
            strip_costs = costs[strip_offset : strip_offset + len(strip)]
            start, layout_index = np.unravel_index(
                strip_costs.argmin(), strip_costs.shape
            )
            symbols = (
                self._layouts[layout_index]
                if strip_costs[start, layout_index] <= _MAX_EXTRA_PIXELS
                else ""
            )
            characters = (
                self._characters[symbol][matches[symbol][0][cell_index]]
                for cell_index, symbol in enumerate(symbols, strip_offset + start)
                if symbol in (LETTER, DIGIT)
            )
            plates.append("".join(characters))
            strip_offset += len(strip)
        return plates
