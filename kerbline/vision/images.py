"""Decoding and template matching for camera images: binary PBM (P4) grids of 8x8 pixel cells."""

import re

import numpy as np

CELL_SIDE = 8

_PBM_HEADER_PATTERN = re.compile(rb"P4\n0*([1-9][0-9]{0,11}) 0*([1-9][0-9]{0,11})\n")


def decode_image_cells(image: bytes | None) -> np.ndarray | None:
    """Decode an image into a (rows, columns) array of cells, or None if it is missing or malformed.

    Each cell is packed into a 64-bit integer whose most significant bit is the top-left pixel.
    """
    header = _PBM_HEADER_PATTERN.match(image or b"")
    if header is None:
        return None
    width, height = int(header[1]), int(header[2])
    if (
        width % CELL_SIDE
        or height % CELL_SIDE
        or len(image) - header.end() != width * height // 8
    ):
        return None
    raster = np.frombuffer(image, np.uint8, offset=header.end())
    cell_bytes = raster.reshape(
        height // CELL_SIDE, CELL_SIDE, width // CELL_SIDE
    ).transpose(0, 2, 1)
    return np.ascontiguousarray(cell_bytes).view(">u8")[:, :, 0].astype(np.uint64)


def find_nearest_templates(
    cells: np.ndarray, templates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and Hamming distance of each cell's nearest template (the first on ties)."""
    nearest_indices = np.zeros(cells.shape, np.intp)
    min_distances = np.full(cells.shape, CELL_SIDE * CELL_SIDE + 1, np.uint8)
    for index, template in enumerate(templates):
        distances = np.bitwise_count(cells ^ template)
        nearest_indices[distances < min_distances] = index
        np.minimum(min_distances, distances, out=min_distances)
    return nearest_indices, min_distances
