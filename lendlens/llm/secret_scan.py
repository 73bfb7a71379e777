"""Detect credentials and use ownership counts to separate copied examples from live secrets.

Uses only built-in Spark functions. Classification shuffles and stores digests of the secrets,
never their raw values.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)

from lendlens.llm.corpus import text_or_empty
from lendlens.llm.groups import salted_join
from lendlens.sources.scratch import checkpoint


class SecretRule(NamedTuple):
    """A detection rule. ``group`` captures the secret, which must end the match and satisfy ``shape``."""

    kind: str
    pattern: str
    group: int = 0
    shape: str = ""


KNOWN_FORMATS = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shape="^.{8}",
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
# A long mixed-case alphanumeric token could be any identifier, so widely shared ones are ignored.
OPAQUE_TOKEN_RULE = SecretRule(
    "opaque", "[A-Za-z0-9_-]{24,}", shape="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"
)
RULES = (*KNOWN_FORMATS, OPAQUE_TOKEN_RULE)

MASKS = {"live": "<SECRET>", "shared": "<SECRET>", "example": "<EXAMPLE_KEY>"}

_SECRET_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, verdict: string,"
    " n_repositories: bigint, n_owners: bigint, match_start: bigint>>"
)


def scan_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Scan each text for secrets and add or replace the ``secrets`` and ``masked_text`` columns.

    Each secret has a kind, code point offsets, corpus-wide counts of the distinct repositories
    and owners with the same value, and a verdict:

    - ``example``: at least ``min_example_owners`` owners and ``min_example_repositories``
      repositories;
    - ``live``: a single owner;
    - ``shared``: anything else.

    ``KNOWN_FORMATS`` matches are always reported; opaque tokens are reported unless classified as
    examples. Secrets are ordered by start offset, then by position in ``RULES``, and overlapping
    secrets share one mask. ``start`` and ``end`` delimit the masked value. ``match_start`` is the
    start of the full match, including the name in an assignment.

    All rows are returned, including those with null or duplicate ids, and duplicates do not affect
    the counts. Null owners count as one owner, and an owner's null repositories count as one
    repository. Texts are scanned in full, in linear time. A null text has no secrets and stays
    null. In texts with secrets, invalid UTF-8 bytes are replaced with U+FFFD.
    """
    candidates = checkpoint(_find_candidates(docs, repository_col, owner_col))
    is_example = (col("n_owners") >= min_example_owners) & (
        col("n_repositories") >= min_example_repositories
    )
    has_single_owner = col("n_owners") == 1
    verdict = (
        when(is_example, "example").when(has_single_owner, "live").otherwise("shared")
    )
    ownership = checkpoint(
        _count_secret_usage(candidates).withColumn("verdict", verdict)
    )
    findings = salted_join(
        candidates.drop("repository", "owner"), ownership, ["digest"]
    ).filter(
        (col("rule") != RULES.index(OPAQUE_TOKEN_RULE)) | (col("verdict") != "example")
    )
    findings_by_text = checkpoint(_aggregate_findings(findings))
    keyed_df = docs.select(_text_join_key().alias("key"), struct("*").alias("row"))
    secrets = coalesce("secrets", array().cast(_SECRET_SPANS_TYPE))
    masked_text = when(col("secrets").isNull(), col("row.text")).otherwise(
        _mask_secrets("row.text")
    )
    output_row = (
        col("row").withField("secrets", secrets).withField("masked_text", masked_text)
    )
    return (
        keyed_df.join(findings_by_text, "key", "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _text_join_key() -> Column:
    """Build a null-safe struct join key that distinguishes texts with null or duplicate ids."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def _value_for_rule(values: list[Column]) -> Column:
    return coalesce(*(when(col("rule") == i, value) for i, value in enumerate(values)))


def _find_candidates(docs: DataFrame, repository_col: str, owner_col: str) -> DataFrame:
    """Return one row per match, with offsets from a running sum of gap and match lengths.

    ``match_start``, ``start`` and ``end`` are in code points; ``byte_start`` and ``byte_end`` are
    in bytes.
    """
    id_cols = ["key", "repository", "owner"]
    text = col("text")
    matches = array(*(regexp_extract_all(text, lit(rule.pattern), 0) for rule in RULES))
    gaps = _value_for_rule([split(text, rule.pattern) for rule in RULES])
    value = _value_for_rule(
        [regexp_extract("part.matches", r.pattern, r.group) for r in RULES]
    )
    segment = concat("part.gaps", "part.matches")
    running_window = Window.partitionBy(*id_cols, "rule").orderBy("position")
    return (
        docs.select(
            _text_join_key().alias("key"),
            col(repository_col).alias("repository"),
            col(owner_col).alias("owner"),
            make_valid_utf8(text_or_empty()).alias("text"),
        )
        .select(*id_cols, "text", posexplode(matches).alias("rule", "matches"))
        .filter(size("matches") > 0)
        .select(*id_cols, "rule", "matches", gaps.alias("gaps"))
        .select(
            "*", posexplode(arrays_zip("gaps", "matches")).alias("position", "part")
        )
        .filter(col("part.matches").isNotNull())
        .withColumn("value", value)
        .select(
            *id_cols,
            "rule",
            "position",
            length(segment).alias("advance"),
            octet_length(segment).alias("byte_advance"),
            length("part.matches").alias("match_length"),
            length("value").alias("length"),
            octet_length("value").alias("byte_length"),
            _value_for_rule([col("value").rlike(rule.shape) for rule in RULES]).alias(
                "well_formed"
            ),
            unhex(sha2("value", 256)).alias("digest"),
        )
        .distinct()
        .withColumn("end", F.sum("advance").over(running_window))
        .withColumn("byte_end", F.sum("byte_advance").over(running_window))
        .filter("well_formed")
        .withColumn("match_start", col("end") - col("match_length"))
        .withColumn("start", col("end") - col("length"))
        .withColumn("byte_start", col("byte_end") - col("byte_length"))
        .select(
            *id_cols,
            "rule",
            "match_start",
            "start",
            "end",
            "byte_start",
            "byte_end",
            "digest",
        )
    )


def _count_secret_usage(candidates: DataFrame) -> DataFrame:
    """Return the match count ``n``, ``n_repositories`` and ``n_owners`` for each digest.

    Uses multi-stage partial aggregation so that no single task receives all rows of a hot key.
    """
    match_count = F.sum("n").alias("n")
    return (
        candidates.groupBy("digest", "owner", "repository")
        .agg(count("*").alias("n"))
        .groupBy("digest", "owner")
        .agg(match_count, count("*").alias("owned"))
        .groupBy("digest")
        .agg(
            match_count,
            F.sum("owned").alias("n_repositories"),
            count("*").alias("n_owners"),
        )
    )


def _aggregate_findings(findings: DataFrame) -> DataFrame:
    """Collect each text's ``secrets``, the byte range to ``keep`` before each mask, and ``last_end``."""
    secret_cols = [
        "start",
        "end",
        "verdict",
        "n_repositories",
        "n_owners",
        "match_start",
    ]
    text_window = Window.partitionBy("key").orderBy("start", "rule")
    max_prev_end = F.max("byte_end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    secret = struct(
        _value_for_rule([lit(rule.kind) for rule in RULES]).alias("kind"), *secret_cols
    )
    mask = create_map(*(lit(item) for pair in MASKS.items() for item in pair))[
        col("verdict")
    ]
    segment = struct("reach", "byte_start", mask.alias("mask"))
    starts_new_mask = col("reach") <= col("byte_start")
    sorted_findings = sort_array(
        collect_list(struct("start", "rule", secret.alias("secret")))
    )
    return (
        findings.select("key", "rule", "byte_start", "byte_end", *secret_cols)
        .distinct()
        .withColumn("reach", coalesce(max_prev_end, lit(0)))
        .groupBy("key")
        .agg(
            sorted_findings["secret"].alias("secrets"),
            sort_array(collect_list(when(starts_new_mask, segment))).alias("keep"),
            F.max("byte_end").alias("last_end"),
        )
    )


def _mask_secrets(text_col: str) -> Column:
    """Mask secrets by slicing bytes, since each string slice would rescan code points from the start."""

    def apply_masks(data: Column) -> Column:
        def render_segment(segment: Column) -> Column:
            unmasked = substr(
                data, segment.reach + 1, segment.byte_start - segment.reach
            )
            return concat(unmasked.cast("string"), segment.mask)

        tail = substr(data, col("last_end") + 1).cast("string")
        return concat(array_join(transform("keep", render_segment), ""), tail)

    # Bind the text as a lambda argument so it is converted once rather than once per slice.
    return transform(array(make_valid_utf8(text_col).cast("binary")), apply_masks)[0]
