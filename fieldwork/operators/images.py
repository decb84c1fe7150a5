"""Image kernels applied one image per row inside ``mapInPandas`` (NumPy, no shuffle).

Images are rows of (height, width, channels, raw bytes, row-major, channels
last).  Every function here works on one decoded ``numpy`` array; the Spark
side maps them over Arrow batches, so the work is spread over all partitions
and never gathered.
"""

from __future__ import annotations

import math

import numpy as np

# Luma weights for RGB to grey.
GREY_WEIGHTS = (0.2989, 0.5870, 0.1140)

# 3 x 3 emboss kernel, applied without flipping.
EMBOSS = np.array([[-2.0, -1.0, 0.0], [-1.0, 1.0, 1.0], [0.0, 1.0, 2.0]])


def decode(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels).astype(np.float64)


def to_grey(img: np.ndarray) -> np.ndarray:
    """(H, W) grey in [0, 255] from 1, 3 or 4 channels (a fourth channel is ignored)."""
    if img.shape[2] == 1:
        return img[:, :, 0]
    r, g, b = GREY_WEIGHTS
    return r * img[:, :, 0] + g * img[:, :, 1] + b * img[:, :, 2]


def to_rgb(img: np.ndarray) -> np.ndarray:
    """(H, W, 3): grey copied to three channels, a fourth channel dropped."""
    if img.shape[2] == 1:
        return np.repeat(img, 3, axis=2)
    return img[:, :, :3]


def resize_bilinear(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resize with half-pixel centres; source coordinates clamped to the image."""
    h, w = img.shape[:2]
    ys = np.clip((np.arange(out_h) + 0.5) * h / out_h - 0.5, 0, h - 1)
    xs = np.clip((np.arange(out_w) + 0.5) * w / out_w - 0.5, 0, w - 1)
    y0 = np.floor(ys).astype(int)
    x0 = np.floor(xs).astype(int)
    y1 = np.minimum(y0 + 1, h - 1)
    x1 = np.minimum(x0 + 1, w - 1)
    wy = (ys - y0)[:, None]
    wx = (xs - x0)[None, :]
    if img.ndim == 3:
        wy, wx = wy[..., None], wx[..., None]
    top = img[y0][:, x0] * (1 - wx) + img[y0][:, x1] * wx
    bottom = img[y1][:, x0] * (1 - wx) + img[y1][:, x1] * wx
    return top * (1 - wy) + bottom * wy


def convolve_same(img: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """out(i, j) = sum k[a, b] * x(i + a - ca, j + b - cb), zero outside the image (no kernel flip)."""
    kh, kw = kernel.shape
    ca, cb = kh // 2, kw // 2
    padded = np.pad(img, ((ca, kh - 1 - ca), (cb, kw - 1 - cb)))
    out = np.zeros_like(img, dtype=np.float64)
    for a in range(kh):
        for b in range(kw):
            out += kernel[a, b] * padded[a:a + img.shape[0], b:b + img.shape[1]]
    return out


def relu(x: np.ndarray) -> np.ndarray:
    return np.maximum(x, 0.0)


def max_pool(x: np.ndarray, size: int = 2, keep_edge: bool = False) -> np.ndarray:
    """Maximum of each size x size block with stride ``size``; a partial edge is dropped, or forms smaller blocks."""
    if keep_edge:
        x = np.pad(x, [(0, -n % size) for n in x.shape], constant_values=-np.inf)
    h, w = (x.shape[0] // size) * size, (x.shape[1] // size) * size
    x = x[:h, :w]
    return x.reshape(h // size, size, w // size, size).max(axis=(1, 3))


def flip_left_right(x: np.ndarray) -> np.ndarray:
    return x[:, ::-1]


def adjust_contrast(x: np.ndarray, factor: float) -> np.ndarray:
    m = x.mean()
    return (x - m) * factor + m


def rotate(x: np.ndarray, angle: float) -> np.ndarray:
    """Rotate about the centre by ``angle`` radians with bilinear sampling; outside points take the nearest edge."""
    h, w = x.shape
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    yy, xx = np.mgrid[0:h, 0:w].astype(np.float64)
    c, s = math.cos(angle), math.sin(angle)
    sy = c * (yy - cy) - s * (xx - cx) + cy
    sx = s * (yy - cy) + c * (xx - cx) + cx
    sy = np.clip(sy, 0, h - 1)
    sx = np.clip(sx, 0, w - 1)
    y0, x0 = np.floor(sy).astype(int), np.floor(sx).astype(int)
    y1, x1 = np.minimum(y0 + 1, h - 1), np.minimum(x0 + 1, w - 1)
    wy, wx = sy - y0, sx - x0
    return (x[y0, x0] * (1 - wy) * (1 - wx) + x[y0, x1] * (1 - wy) * wx
            + x[y1, x0] * wy * (1 - wx) + x[y1, x1] * wy * wx)


def augment(x: np.ndarray, seed: int, image_id: int, copy: int, contrast: float = 0.1, turn: float = 0.1) -> np.ndarray:
    """Seeded random flip, contrast factor in [1 - contrast, 1 + contrast] and rotation within +-turn of a full turn."""
    rng = np.random.default_rng([seed, image_id, copy])
    out = x
    if rng.random() < 0.5:
        out = flip_left_right(out)
    out = adjust_contrast(out, rng.uniform(1 - contrast, 1 + contrast))
    out = rotate(out, rng.uniform(-turn, turn) * 2 * math.pi)
    return np.clip(out, 0.0, 1.0)


# Fixed filter bank for image features: smoothing, horizontal and vertical edges, emboss, and a Laplacian.
FILTER_BANK = [
    np.full((3, 3), 1.0 / 9.0),
    np.array([[-1.0, -2.0, -1.0], [0.0, 0.0, 0.0], [1.0, 2.0, 1.0]]),
    np.array([[-1.0, 0.0, 1.0], [-2.0, 0.0, 2.0], [-1.0, 0.0, 1.0]]),
    EMBOSS,
    np.array([[0.0, 1.0, 0.0], [1.0, -4.0, 1.0], [0.0, 1.0, 0.0]]),
]


def bank_features(rgb: np.ndarray, grid: int = 4) -> np.ndarray:
    """Conv (each filter, each channel) -> ReLU -> 2x2 max pool, summarised by a coarse grid of means and a max."""
    feats = []
    for ch in range(rgb.shape[2]):
        plane = rgb[:, :, ch]
        for k in FILTER_BANK:
            pooled = max_pool(relu(convolve_same(plane, k)))
            h, w = pooled.shape
            gh, gw = h // grid, w // grid
            cells = pooled[:gh * grid, :gw * grid].reshape(grid, gh, grid, gw).mean(axis=(1, 3))
            feats.extend(cells.ravel().tolist())
            feats.append(float(pooled.max()))
    return np.asarray(feats)
