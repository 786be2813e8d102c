"""Synthetic training data for the secret tagger, generated from an unlabelled corpus.

Real secrets should not be collected into a training set. Instead, corpus excerpts provide examples
of ordinary text, random strings in common credential formats provide positives, and harmless
look-alikes provide hard negatives. All generated credentials are random and grant no access.
"""

import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, pmod, substr, xxhash64

from factwatch.llm.batches import map_batches
from factwatch.llm.secret_patterns import Finding, find_pattern_matches

EXCERPT_CHARS = 160

# In a template, <x8> expands to eight random characters from alphabet x, and <x8-20> to 8-20.
_ALPHABETS = {
    "a": ascii_lowercase,
    "b": ascii_letters + digits + "+/",
    "c": ascii_uppercase,
    "d": digits,
    "h": digits + "abcdef",
    "H": digits + "ABCDEF",
    "l": ascii_lowercase + digits,
    "m": ascii_letters + digits,
    "u": ascii_letters + digits + "-_",
    "U": ascii_uppercase + digits,
}
_PLACEHOLDER = re.compile(r"<(\w)(\d+)(?:-(\d+))?>")

# Keys count as secrets in any context; passwords only when the context identifies them.
_KEY_TEMPLATES = (
    "<m24-48>",
    "<b40>",
    "<u32-44>",
    "<h32-64>",
    "<H32-64>",
    "AKIA<U16>",
    "AIza<u35>",
    "ghp_<m36>",
    "glpat-<u20>",
    "sk-<m32-48>",
    "sk_live_<m24>",
    "xoxb-<d12>-<d12>-<m24>",
    "eyJ<m17-33>.eyJ<m30-70>.<u43>",
)
_PASSWORD_TEMPLATES = ("<m8-20>", "<l10-20>", "<c1><a4-8><d2-4>", "<m5-8>!<m5-8>")
_SECRET_CONTEXTS = (
    'password = "{}"',
    "passwd: {}",
    "pwd={}",
    "DB_PASS={}",
    "the password is {}",
    "passphrase: '{}'",
    '"client_secret": "{}",',
    "SECRET_KEY = '{}'",
    "private_key: {}",
    "export ACCESS_KEY={}",
    "x-api-key: {}",
    "--token {}",
    "credentials={}",
    "Authorization: Bearer {}",
    "postgres://<a4-8>:{}@<a4-8>.example.com",
)
_HARD_NEGATIVE_TEMPLATES = (
    "<d1-19>",
    "<d1-3>.<d1-3>.<d1-3>.<d1-3>",
    "<d4>-<d2>-<d2>T<d2>:<d2>:<d2>Z",
    "<d3>-<d3>-<d4>",
    "+<d1-2> (<d3>) <d3>-<d4>",
    "v<d1>.<d1-2>.<d1-2>",
    "<a2-12>.<d2>@<a4><d1>.example.com",
    "<h8>-<h4>-<h4>-<h4>-<h12>",
    "https://example.com/<a3-9>/<a3-9>-<d1-5>.html",
    "/usr/<a3-6>/<a3-8><d1>/<a3-8>_<a3-8>.py",
    "<a3-6><c1><a3-8><c1><a3-8>",
    "<c1><a3-8><c1><a3-8><d1-2>",
    "<c3-8>_<c3-8>",
    "<a2-8><d1-3>",
    "<a14-34>",
    "<c14-34>",
    "#<h6>",
)
_BENIGN_CONTEXTS = (
    "{}",
    '<a3-8> = "{}"',
    "<a3-8>: {}",
    "<c3-8>={}",
    '"<a3-8>_id": "{}",',
    "{} the password is <a3-9>",
    "{} a secret <a3-9>",
    "{} the token <a2-9>",
    "{} key <a2-9>",
)


def bootstrap_labels(
    docs: DataFrame, max_excerpts: int = 1000, n_variants: int = 3, seed: int = 0
) -> DataFrame:
    """Generate `n_variants` rows of `text` and `secrets` for each of up to `max_excerpts` excerpts.

    Excerpts are sampled by hash, so the result is independent of row order and partitioning. Regex
    matches within an excerpt are also labelled. Purely synthetic rows are always added so that a
    tagger can be trained even on an empty corpus.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    start = pmod(xxhash64(text), greatest(F.length(text) - EXCERPT_CHARS, lit(1))) + 1
    # Downsample first so the final limit task does not receive a full sample from every partition.
    sample_modulus = max(docs.count() // (2 * max_excerpts), 1)
    excerpts = (
        docs.select(substr(text, start.cast("int"), lit(EXCERPT_CHARS)).alias("text"))
        .withColumn("hash", xxhash64("text"))
        .filter(col("hash") % sample_modulus == 0)
        .orderBy("hash")
        .limit(max_excerpts)
    )
    empty_excerpts = docs.sparkSession.range(0, 300, 1, 1).select(lit(""), "id")

    def label_batch(batch: pa.RecordBatch):
        raw = batch["text"].cast(pa.binary()).to_pylist()
        hashes = batch["hash"].to_pylist()
        rows = []
        for excerpt, text_hash, findings in zip(
            raw, hashes, find_pattern_matches(batch["text"])
        ):
            rng, excerpt = random.Random(f"{seed} {text_hash}"), excerpt.decode(
                errors="replace"
            )
            rows += [
                _generate_example(rng, excerpt, findings) for _ in range(n_variants)
            ]
        return list(zip(*rows))

    schema = "text string, secrets array<struct<start: int, end: int>>"
    return map_batches(excerpts.union(empty_excerpts), label_batch, schema)


def _generate_example(
    rng: random.Random, excerpt: str, findings: list[Finding]
) -> tuple[str, list]:
    """Join the excerpt and synthetic snippets in random order; return the text and secret spans."""
    parts = [_generate_snippet(rng) for _ in range(rng.randint(1, 2 if excerpt else 5))]
    parts.append(
        (excerpt, [(finding.value_start, finding.end) for finding in findings])
    )
    rng.shuffle(parts)
    text, secrets = "", []
    for part, spans in parts:
        secrets += [(len(text) + start, len(text) + end) for start, end in spans]
        text += part + rng.choice(" \n")
    return text, secrets


def _generate_snippet(rng: random.Random) -> tuple[str, list[tuple[int, int]]]:
    def expand(placeholder: re.Match) -> str:
        alphabet, min_length, max_length = placeholder.groups()
        length = rng.randint(int(min_length), int(max_length or min_length))
        return "".join(rng.choices(_ALPHABETS[alphabet], k=length))

    contexts, templates, is_secret = rng.choice(
        [
            (_SECRET_CONTEXTS, _KEY_TEMPLATES, True),
            (_SECRET_CONTEXTS, _PASSWORD_TEMPLATES, True),
            (_BENIGN_CONTEXTS, _KEY_TEMPLATES, True),
            (_BENIGN_CONTEXTS, _HARD_NEGATIVE_TEMPLATES, False),
            (_BENIGN_CONTEXTS, _HARD_NEGATIVE_TEMPLATES, False),
        ]
    )
    context, value = (
        _PLACEHOLDER.sub(expand, rng.choice(x)) for x in (contexts, templates)
    )
    start = context.index("{}")
    return context.format(value), [(start, start + len(value))] if is_secret else []
