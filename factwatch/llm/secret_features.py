"""Features for the secret tagger: token shape, neighbouring tokens and document statistics."""

from collections.abc import Iterator

import numpy as np

from factwatch.llm.arrays import HashSet, lengths_to_offsets, sum_segments
from factwatch.llm.texts import Texts, Words, byte_table

MAX_VOCABULARY = 2000

_TOKEN_BYTES = byte_table(r"[0-9A-Za-z\x80-\xFF]")


def _build_byte_class_table(*patterns: str) -> bytes:
    """Build a translation table with bit k set for bytes that match the k-th pattern."""
    tables = [byte_table(pattern) for pattern in patterns]
    return bytes(
        sum(table[byte] << k for k, table in enumerate(tables)) for byte in range(256)
    )


# The low five bits classify a token's bytes; the high three classify the separator after it.
_BYTE_CLASSES = _build_byte_class_table(
    "[a-z]", "[A-Z]", "[0-9]", "[g-zG-Z]", r"[\x80-\xFF]", r"\s", "[=:]", "[\"']"
)
_DIGIT = 1 << 2
_SPACE = 1 << 5
_ASSIGNMENT = 1 << 6
_JOINERS = _build_byte_class_table("[-_.]", "[+/.]", "[@]")

_LENGTH_CLASS = np.searchsorted(
    [2, 3, 4, 5, 6, 8, 10, 13, 16, 20, 28], np.arange(29), side="right"
)
_N_LENGTHS = _LENGTH_CLASS[-1] + 1
_N_WORDS = MAX_VOCABULARY + 1

# The cardinality of each feature group, in the order `_iter_feature_groups` yields them.
_GROUP_STARTS = lengths_to_offsets(
    [32 * _N_LENGTHS, 8 * _N_LENGTHS, 64 * 8, 64 * 8, 16 * _N_LENGTHS, 16 * _N_LENGTHS]
    + [_N_WORDS] * 4
    + [16 * 8]
)
N_FEATURES = int(_GROUP_STARTS[-1])


def tokenize(texts: Texts) -> Words:
    """Split texts into alphanumeric tokens. A secret containing punctuation spans several."""
    return texts.words(_TOKEN_BYTES)


def build_vocabulary(tokens: Words) -> np.ndarray:
    """Return sorted hashes of the most frequent lowercased tokens seen at least five times."""
    hashes, counts = np.unique(_hash_lowercase_tokens(tokens), return_counts=True)
    top_idx = np.argsort(-counts, kind="stable")[:MAX_VOCABULARY]
    return np.sort(hashes[top_idx[counts[top_idx] >= 5]])


def extract_token_features(
    tokens: Words, vocabulary: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield one array per feature group, holding each token's active feature index."""
    groups = _iter_feature_groups(tokens, vocabulary)
    return (
        start + group for start, group in zip(_GROUP_STARTS[:-1], groups, strict=True)
    )


def _hash_lowercase_tokens(tokens: Words) -> np.ndarray:
    return tokens._replace(texts=tokens.texts.lower()).hashes()


def _iter_feature_groups(tokens: Words, vocabulary: np.ndarray) -> Iterator[np.ndarray]:
    texts, starts, ends, offsets = tokens
    n_tokens = np.diff(offsets)
    first_idx = offsets[:-1][n_tokens > 0]
    last_idx = offsets[1:][n_tokens > 0] - 1

    def get_neighbour(values: np.ndarray, step: int, fill_value: int = 0) -> np.ndarray:
        shifted = np.roll(values, -step)
        shifted[last_idx if step > 0 else first_idx] = fill_value
        return shifted

    byte_classes = np.frombuffer(texts.data.translate(_BYTE_CLASSES), np.uint8)
    token_flags = np.bitwise_or.reduceat(byte_classes, starts).astype(np.int16)
    token_flags[last_idx] = token_flags[last_idx] & 31 | _SPACE
    joiner = np.frombuffer((texts.data + b" ").translate(_JOINERS), np.uint8)[ends]
    joiner[last_idx] = 0
    alnum_flags = token_flags & 7
    sep_after = token_flags >> 5 | joiner << 3
    sep_before = get_neighbour(sep_after, -1, _SPACE >> 5)
    length_bucket = _LENGTH_CLASS.astype(np.int16).take(ends - starts, mode="clip")

    # Random strings have frequent transitions between lowercase, uppercase and digits.
    classes = byte_classes & 7
    is_transition = np.zeros(len(byte_classes), bool)
    is_transition[1:] = (
        (classes[1:] != classes[:-1]) & (classes[1:] > 0) & (classes[:-1] > 0)
    )
    is_transition[starts] = False
    n_transitions = np.minimum(
        np.add.reduceat(is_transition, starts, dtype=np.int32), 7
    )

    yield (token_flags & 31) + 32 * length_bucket
    yield n_transitions + 8 * length_bucket
    yield sep_before + 64 * alnum_flags
    yield sep_after + 64 * alnum_flags
    token_shape = 2 * alnum_flags + 16 * length_bucket
    yield get_neighbour(token_shape, -1) + (sep_before & 1)
    yield get_neighbour(token_shape, 1) + (sep_after & 1)

    token_ids = np.zeros(len(starts), np.int16)
    hits, vocab_idx = HashSet(vocabulary).matches(_hash_lowercase_tokens(tokens))
    token_ids[hits] = vocab_idx + 1
    yield token_ids
    yield get_neighbour(token_ids, 1)
    yield get_neighbour(token_ids, -1)
    yield get_neighbour(get_neighbour(token_ids, -1), -1)

    def bucketize_ratio(flag: int) -> np.ndarray:
        ratio = sum_segments(token_flags & flag > 0, offsets) / np.maximum(n_tokens, 1)
        return np.searchsorted([0.05, 0.15, 0.3], ratio)

    yield np.repeat(
        bucketize_ratio(_ASSIGNMENT) + 4 * bucketize_ratio(_DIGIT), n_tokens
    ) + 16 * alnum_flags
