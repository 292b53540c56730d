"""Text normalisation used by search-phrase splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width ASCII forms U+FF01..U+FF5E map to U+0021..U+007E; the ideographic
# space U+3000 maps to a plain space.
FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　"
HALF_WIDTH = "".join(chr(c) for c in range(0x21, 0x7F)) + " "

# Maximal runs of CJK ideographs: the unified block, extension A, the
# compatibility block and the supplementary-plane extensions.
CJK_RUN = r"[\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{2FA1F}]+"
LATIN_RUN = r"[a-z0-9]+"


def half_width_lower(col: Column | str) -> Column:
    """Map full-width forms to half-width ones, then lower-case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.translate(c, FULL_WIDTH, HALF_WIDTH))
