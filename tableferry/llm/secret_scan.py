"""Detect credentials and classify them by how many repositories and owners they appear under.

An example key from documentation appears in many repositories across many owners, while a leaked key is specific to
its owner. Candidate hashes are therefore aggregated over the corpus, and each finding gets a verdict:

``example``   widely copied,
``live``      not widely copied, and has enough entropy to be real,
``doubtful``  not widely copied, but looks like a word or a placeholder.

The base detectors report every match. The others are prone to false positives and report only live findings. Secret
values never leave the task that reads their text; only their hashes are stored or shuffled.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.corpus import (
    Columns,
    broadcast_if_small,
    document_key,
    unwrap_rows,
    with_computed_columns,
    wrap_rows,
)
from tableferry.operators.skew import hot_key_join
from tableferry.session import written


@dataclass(frozen=True)
class Detector:
    """A regex rule for one kind of credential, using leftmost, non-overlapping matches.

    The value is the last capture group, or the whole match if there is none, and must be at least ``min_length`` long.
    """

    kind: str
    pattern: str
    min_length: int = 0
    base: bool = False


# Credential patterns. Findings with the same start offset are listed in this order.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        base=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}", base=True),
    Detector("hex", r"[0-9a-f]{32,}", base=True),
    Detector(
        "vendor", r"\b(?:gh[opsu]_|glpat-|xox[abp]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{16,}"
    ),
    Detector("url", r"://[^\s:/@]+:([^\s:/@]+)@", min_length=8),
    Detector("bearer", r"\bBearer\x20+([A-Za-z0-9+/_.=-]{16,})"),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*([A-Za-z0-9+/=][A-Za-z0-9+/=\s]*)",
        min_length=64,
    ),
    Detector("opaque", r"[A-Za-z0-9+_]{28,}"),
)
KINDS = [detector.kind for detector in DETECTORS]
BASE_KINDS = [detector.kind for detector in DETECTORS if detector.base]

# Common placeholders for credentials.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|your|xxxxx|12345678"
)
MIN_BITS_PER_CHARACTER = 2.5

_CANDIDATES_SCHEMA = (
    "candidates array<struct<start: long, detector: int, end: long, value_start: long, value_end: long, "
    "digest: string, looks_live: boolean>>"
)


@dataclass(frozen=True)
class ExampleCriteria:
    """A value is an example if it appears in at least ``min_repositories`` repositories and ``min_owners`` owners.

    ``owner`` and ``repository`` are column names. If ``repository`` is unset, each distinct text counts as a
    repository, so exact duplicates of one leak do not make it an example. Null counts as a distinct owner or
    repository.
    """

    owner: str = "source"
    repository: str | None = None
    min_repositories: int = 5
    min_owners: int = 3


def scan(docs: DataFrame, criteria: ExampleCriteria = ExampleCriteria()) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each row (``doc_id``, ``text``). Findings sort by start, then detector.

    A finding has ``kind``, the match's ``start`` and ``end``, ``value_start`` and ``value_end`` (all code point
    offsets, end exclusive), the value's ``digest``, ``n_repositories``, ``n_owners`` and ``verdict``. A null text has
    no findings. Ids may be null or duplicated, and other columns are ignored.
    """
    candidates = _find_candidates(docs, criteria)
    findings = _findings(candidates, criteria)
    empty_findings = F.array().cast(findings.schema["findings"].dataType)
    rows = candidates.select("document").join(findings, "document", "left")
    return rows.select(
        "document.doc_id", F.coalesce("findings", empty_findings).alias("findings")
    )


def redact(
    docs: DataFrame,
    criteria: ExampleCriteria = ExampleCriteria(),
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace each value that ``scan`` finds with ``mask``, except for examples. All rows and columns are preserved."""

    def redact_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        for row in np.flatnonzero(batch["spans"].is_valid()):
            texts[row] = _mask_spans(texts[row], batch["spans"][row].as_py(), mask)
        return {"text": texts}

    findings = _findings(_find_candidates(docs, criteria), criteria).select(
        "document", F.inline("findings")
    )
    secrets_by_doc = findings.filter(F.col("verdict") != "example").groupBy("document")
    spans = written(
        secrets_by_doc.agg(
            F.collect_list(F.struct("value_start", "value_end")).alias("spans")
        )
    )
    rows = wrap_rows(docs, document_key().alias("document")).join(
        broadcast_if_small(spans, "spans"), "document", "left"
    )
    return unwrap_rows(
        with_computed_columns(
            rows, redact_batch, "text string", consuming=("text", "spans")
        )
    )


def looks_live(value: str) -> bool:
    """Return whether a value contains letters and digits, has high entropy, and is not a known placeholder."""
    if not (re.search("[A-Za-z]", value) and re.search("[0-9]", value)):
        return False
    entropy_bits = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    )
    # Skip the placeholder check for long values such as private keys, which can match it by chance.
    return entropy_bits >= MIN_BITS_PER_CHARACTER * len(value) and (
        len(value) > 100 or not re.search(_PLACEHOLDER_PATTERN, value)
    )


def _find_candidates(docs: DataFrame, criteria: ExampleCriteria) -> DataFrame:
    """Find candidate secrets in a single pass over the texts. The materialized result contains no text."""

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"]
        candidates = [[] for _ in range(len(batch))]
        for detector_index, detector in enumerate(DETECTORS):
            # Prefilter with Arrow, which rules out most texts in linear time but does not return match offsets.
            for row in np.flatnonzero(
                pc.match_substring_regex(texts, detector.pattern).fill_null(False)
            ):
                seen_spans = {
                    (candidate["value_start"], candidate["value_end"])
                    for candidate in candidates[row]
                }
                matches = _iter_matches(texts[row].as_py(), detector_index)
                candidates[row] += (
                    m
                    for m in matches
                    if detector.base
                    or (m["value_start"], m["value_end"]) not in seen_spans
                )
        return {"candidates": candidates}

    provenance_columns = F.xxhash64(criteria.owner).alias("owner"), F.xxhash64(
        criteria.repository or "text"
    ).alias("repository")
    return written(
        with_computed_columns(
            docs.select(document_key().alias("document"), *provenance_columns, "text"),
            scan_batch,
            _CANDIDATES_SCHEMA,
        )
    )


def _iter_matches(text: str, detector_index: int) -> Iterator[Columns]:
    detector = DETECTORS[detector_index]
    pattern = re.compile(detector.pattern, re.ASCII)
    for match in pattern.finditer(text):
        value = match[pattern.groups]
        if len(value) >= detector.min_length:
            yield {
                "start": match.start(),
                "detector": detector_index,
                "end": match.end(),
                "value_start": match.start(pattern.groups),
                "value_end": match.end(pattern.groups),
                "digest": hashlib.blake2b(value.encode(), digest_size=16).hexdigest(),
                "looks_live": looks_live(value),
            }


def _findings(candidates: DataFrame, criteria: ExampleCriteria) -> DataFrame:
    """Classify the candidates and return ``findings`` for each ``document`` that has at least one."""
    occurrences = candidates.select(
        "document", "owner", "repository", F.inline("candidates")
    )
    digest_counts = occurrences.groupBy("digest").agg(
        F.count_distinct("repository").alias("n_repositories"),
        F.count_distinct("owner").alias("n_owners"),
    )
    is_example = (F.col("n_repositories") >= criteria.min_repositories) & (
        F.col("n_owners") >= criteria.min_owners
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("doubtful")
    )
    classified = hot_key_join(
        occurrences, digest_counts, ["digest"], spread_by=["document"]
    )
    classified = classified.withColumns(
        {"kind": F.lit(KINDS)[F.col("detector")], "verdict": verdict}
    )
    reported = classified.filter(
        F.col("kind").isin(BASE_KINDS) | (F.col("verdict") == "live")
    )
    finding = F.struct(
        "kind",
        "start",
        "end",
        "value_start",
        "value_end",
        *digest_counts.columns,
        "verdict",
    )
    return reported.groupBy("document").agg(
        _collect_sorted(finding, "start", "detector").alias("findings")
    )


def _collect_sorted(value: Column, *order_by: str) -> Column:
    return F.sort_array(F.collect_set(F.struct(*order_by, value.alias("value"))))[
        "value"
    ]


def _mask_spans(text: str, spans: list[Columns], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (span["value_start"], span["value_end"]) for span in spans
    ):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
