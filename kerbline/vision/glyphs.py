"""A lightweight text recogniser that matches each image cell against glyph templates."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from kerbline.operators.inference import ModelLoader
from kerbline.plans.sizing import collect_if_small
from kerbline.vision.images import decode_image_cells, find_nearest_templates

# The model has one template per character and is serialised with every task, so cap its size.
MAX_GLYPHS = 65_536


class GlyphRecogniser:
    """Classifies each cell as the nearest glyph, breaking ties by lowest code point."""

    def __init__(self, glyphs: dict[str, bytes]):
        if not glyphs:
            raise ValueError("the glyph model is empty")
        self._characters = np.array(sorted(glyphs), dtype=object)
        self._templates = np.array(
            [int.from_bytes(glyphs[c]) for c in self._characters], np.uint64
        )

    def __call__(self, images: list[bytes]) -> list[list[str] | None]:
        """Return each image's non-empty text lines, top to bottom, or None if it cannot be decoded."""
        grids = [decode_image_cells(image) for image in images]
        cells = [grid.ravel() for grid in grids if grid is not None]
        if not cells:
            return [None] * len(images)
        glyph_indices, _ = find_nearest_templates(
            np.concatenate(cells), self._templates
        )
        text, start, results = "".join(self._characters[glyph_indices]), 0, []
        for grid in grids:
            if grid is None:
                results.append(None)
                continue
            width, end = grid.shape[1], start + grid.size
            lines = (
                text[offset : offset + width].strip(" ")
                for offset in range(start, end, width)
            )
            results.append([line for line in lines if line])
            start = end
        return results


def build_glyph_model_loader(glyph_model: DataFrame) -> ModelLoader:
    """Build a ``GlyphRecogniser`` loader from a DataFrame with ``glyph`` and ``pixels`` columns."""
    table = collect_if_small(glyph_model, MAX_GLYPHS)
    if table is None:
        raise ValueError(f"a glyph model may have at most {MAX_GLYPHS} glyphs")
    glyphs = dict(zip(table["glyph"].to_pylist(), table["pixels"].to_pylist()))
    return partial(GlyphRecogniser, glyphs)
