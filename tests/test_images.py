import struct
import zlib

import numpy as np
import pytest
from tessera.runtime import qualified


def _png(rgb: np.ndarray) -> bytes:
    """Minimal 8-bit PNG writer for test images of one (grey), three or four channels."""
    h, w, channels = rgb.shape
    raw = b"".join(b"\x00" + rgb[i].astype(np.uint8).tobytes() for i in range(h))

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


@pytest.fixture(scope="module")
def image_dir(tmp_path_factory):
    """Reddish and bluish images in two class folders, a text file and a cut-off PNG."""
    root = tmp_path_factory.mktemp("imgs")
    rng = np.random.default_rng(1)
    written = {}
    for cls, base in (("marsh_lily", (200, 40, 40)), ("frost_aster", (40, 40, 200))):
        d = root / "images" / "b0" / cls
        d.mkdir(parents=True)
        for i in range(12):
            img = np.clip(np.array(base) + rng.integers(-30, 30, (9 + i, 7 + i, 3)), 0, 255).astype(np.uint8)
            (d / f"img_{i:03d}.png").write_bytes(_png(img))
            written[f"/images/b0/{cls}/img_{i:03d}.png"] = img
    np.savez(root.parent / f"{root.name}-written.npz", **{k.replace("/", "|"): v for k, v in written.items()})
    (root / "images" / "b0" / "LICENSE_0.txt").write_text("made-up licence text for the test")
    cut = _png(np.full((10, 10, 3), 99))
    (root / "images" / "b0" / "marsh_lily" / "img_999.png").write_bytes(cut[: len(cut) // 2])
    single = root / "one"
    single.mkdir()
    (single / "px.png").write_bytes(_png(np.array([[[10, 20, 30]]])))
    return root


def _bilinear_loop(img, size):
    h, w, c = img.shape
    out = np.zeros((size, size, c))
    for i in range(size):
        for j in range(size):
            y, x = i * h / size, j * w / size
            y0, x0 = int(np.floor(y)), int(np.floor(x))
            y1, x1 = min(y0 + 1, h - 1), min(x0 + 1, w - 1)
            fy, fx = y - y0, x - x0
            out[i, j] = ((1 - fy) * (1 - fx) * img[y0, x0] + (1 - fy) * fx * img[y0, x1]
                         + fy * (1 - fx) * img[y1, x0] + fy * fx * img[y1, x1])
    return np.rint(out)


LABELLED_SQL = """
SELECT path, length, regexp_extract(path, '^/images/[^/]+/([^/]+)/[^/]+$', 1) AS class,
       CASE regexp_extract(path, '^/images/[^/]+/([^/]+)/[^/]+$', 1) WHEN 'marsh_lily' THEN 1 WHEN 'frost_aster' THEN 0 END AS label
FROM image_files WHERE regexp_extract(path, '^/images/[^/]+/([^/]+)/[^/]+$', 1) IN ('marsh_lily', 'frost_aster')
"""

HEAD_SQL = """
WITH c AS (SELECT regexp_extract(path, '^/images/[^/]+/([^/]+)/[^/]+$', 1) AS class, path FROM image_files)
SELECT class, CAST(rk AS INTEGER), path FROM (
    SELECT class, path, row_number() OVER (PARTITION BY class ORDER BY path) AS rk FROM c WHERE class <> '')
WHERE rk <= 100
"""


def test_paths_get_the_scheme_of_their_file_system(spark, tmp_path):
    assert qualified(spark, str(tmp_path)) == qualified(spark, f"file:{tmp_path}") == f"file://{tmp_path}"
