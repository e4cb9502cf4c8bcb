"""Detect credentials and use their distribution across the corpus to identify those likely to be live.

A key shared by many unrelated owners is assumed to come from a tutorial. A high-entropy key with a single owner has
probably leaked. Candidates are hashed inside the scanning task, so no table or shuffle contains a plaintext secret.
"""

import hashlib
import math
import re
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    make_valid_utf8,
    struct,
    transform,
    when,
)

from roadsieve.llm.arrays import apply_text_kernel
from roadsieve.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    column,
    content_key,
    alias_columns,
    join_results,
)
from roadsieve.operators.skew import skew_join
from roadsieve.session import materialize, temporary_tables

# Published access token formats: GitHub, GitLab, Slack, Stripe, Google, and JSON Web Tokens.
_PROVIDER_FORMATS = (
    r"gh[pousr]_[A-Za-z0-9]{36,}",
    r"glpat-[\w-]{20,}",
    r"xox[abprs]-[A-Za-z0-9-]{10,}",
    r"[sr]k_live_[A-Za-z0-9]{16,}",
    r"AIza[\w-]{35}",
    r"eyJ[\w-]{8,500}\.eyJ[\w-]{8,}\.[\w-]{8,}",
)
# Maps each kind to (pattern, minimum candidate length). The pattern's only capture group is the candidate.
SECRET_KINDS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
    "provider": (rf"\b({'|'.join(_PROVIDER_FORMATS)})", 15),
    "url": (r"://[\w.%-]+:([^\s/:@]+)@", 6),
}

_ANY_SECRET_PATTERN = "|".join(pattern for pattern, _ in SECRET_KINDS.values())
_PLACEHOLDER = re.compile(
    r"example|sample|dummy|change_?me|your|placeholder|redacted|123456|(.)\1{5}",
    re.IGNORECASE,
)
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
            "hash": pa.binary(),
            "bits": pa.float64(),
        }
    )
)


def scan_secrets(
    docs: DataFrame,
    *,
    repository_col: str,
    owner_col: str,
    example_owners: int = 3,
    example_repositories: int = 10,
    min_bits: float = 32,
    whole_assignments: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column of each document's candidates, sorted by ``start`` and then in ``SECRET_KINDS`` order.

    Each candidate has ``start`` and ``end`` code point offsets, a ``kind``, the number of ``owners`` and
    ``repositories`` in which the same string is a candidate, and a ``verdict``:

    - ``example``: at least ``example_owners`` owners, or multiple owners and ``example_repositories`` repositories;
    - ``placeholder``: matches a placeholder pattern, or has less than ``min_bits`` of entropy;
    - ``shared``: looks live, but has more than one owner;
    - ``live``: looks live and has a single owner, regardless of the number of repositories.

    With ``whole_assignments``, an ``assign`` candidate starts at its keyword instead of its value. Its verdict still
    depends only on the value.

    Null and empty texts have no candidates, and long texts are scanned in full. Null ids are supported, and a null
    owner or repository counts as one distinct value. Duplicate rows do not inflate counts and get identical results.
    """
    join_key = content_key(id_col, text_col)
    candidates = apply_text_kernel(
        partial(_find_candidates, whole_assignments=whole_assignments),
        make_valid_utf8(column(text_col)),
        "array<struct<start int, end int, kind string, hash binary, bits double>>",
        piece_bytes=8 << 20,
    )
    verdict = (
        when(col("owners") >= example_owners, "example")
        .when(
            (col("owners") > 1) & (col("repositories") >= example_repositories),
            "example",
        )
        .when(col("bits") < min_bits, "placeholder")
        .when(col("owners") > 1, "shared")
        .otherwise("live")
    )
    location_cols = {
        **join_key,
        "owner": column(owner_col),
        "repository": column(repository_col),
    }
    with temporary_tables(docs.sparkSession) as persist:
        matches = persist(
            docs.select(*alias_columns(location_cols), inline(candidates))
        )
        joined = skew_join(
            matches,
            persist(_count_owners_and_repositories(matches)),
            ["hash"],
            counted_in="sightings",
        )
        findings = materialize(
            joined.withColumn("verdict", verdict)
            .groupBy(*DOCUMENT_KEY_COLUMNS)
            .agg(_sort_secrets())
        )
    return join_results(
        docs,
        findings,
        join_key,
        lambda result: {"secrets": coalesce(result["secrets"], array())},
    )


def _count_owners_and_repositories(matches: DataFrame) -> DataFrame:
    """Count matches, repositories and owners per hash, aggregating in stages to avoid skew on hot keys."""
    total_matches = F.sum("sightings").alias("sightings")
    return (
        matches.groupBy("hash", "owner", "repository")
        .agg(F.count("*").alias("sightings"))
        .groupBy("hash", "owner")
        .agg(total_matches, F.count("*").alias("repositories"))
        .groupBy("hash")
        .agg(
            total_matches,
            F.sum("repositories").alias("repositories"),
            F.count("*").alias("owners"),
        )
    )


def _sort_secrets() -> Column:
    rank = array_position(lit(list(SECRET_KINDS)), col("kind")).alias("rank")
    secrets = collect_set(
        struct("start", rank, "end", "kind", "owners", "repositories", "verdict")
    )
    return transform(
        array_sort(secrets), lambda secret: secret.dropFields("rank")
    ).alias("secrets")


def _find_candidates(texts: pa.Array, whole_assignments: bool) -> pa.Array:
    """Prefilter texts with a combined regex, then find the leftmost non-overlapping matches of each kind."""
    candidates: list[list[tuple]] = [[] for _ in range(len(texts))]
    for row_idx in np.flatnonzero(pc.match_substring_regex(texts, _ANY_SECRET_PATTERN)):
        text = texts[row_idx].as_py()
        for kind, (pattern, min_length) in SECRET_KINDS.items():
            span_group = 0 if whole_assignments and kind == "assign" else 1
            candidates[row_idx] += [
                (
                    *match.span(span_group),
                    kind,
                    hashlib.sha256(match[1].encode()).digest()[:16],
                    _entropy_bits(match[1]),
                )
                for match in re.finditer(pattern, text, re.ASCII)
                if len(match[1]) >= min_length
            ]
    return pa.array(candidates, _CANDIDATES_TYPE)


def _entropy_bits(value: str) -> float:
    """Return the string's total Shannon entropy in bits, or 0 for a placeholder or a plain name without digits."""
    if _PLACEHOLDER.search(value) or re.fullmatch(r"[a-z_.-]+|[A-Z_.-]{,19}", value):
        return 0.0
    return sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )
