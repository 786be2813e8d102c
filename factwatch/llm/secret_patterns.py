"""Regex-based secret detection."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Finding(NamedTuple):
    """A match span in code points (end exclusive) and the offset where the secret value starts."""

    kind: str
    start: int
    end: int
    value_start: int


# Maps each kind to its regex and the minimum length of the secret (the last capture group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}


def find_pattern_matches(texts: pa.Array) -> list[list[Finding]]:
    """Return each text's matches, sorted by start then kind. Same-kind matches never overlap."""
    results = [[] for _ in range(len(texts))]
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    for kind, (pattern, min_length) in PATTERNS.items():
        # Prefilter with Arrow: it finds the few matching texts in linear time but gives no offsets.
        for row in np.flatnonzero(pc.match_substring_regex(raw, pattern)):
            for match in re.finditer(
                pattern, raw[row].as_py().decode(errors="replace"), re.ASCII
            ):
                if len(match[match.lastindex]) >= min_length:
                    results[row].append(
                        Finding(kind, *match.span(), match.start(match.lastindex))
                    )
    return [sorted(findings, key=lambda finding: finding.start) for findings in results]
