"""Settings of the taxonomy job, kept in frozen dataclasses.

One object carries everything a run depends on, so the same value feeds the
prompts, the filters and the stored stage locations.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# The closed list of level-1 topic names the extraction prompt allows, in the
# order the prompt lists them. Runs normally take the list from the
# topic_vocabulary table; this is the default when no table is given.
DEFAULT_LEVEL1 = (
    "App",
    "Call",
    "Change Address or Telephone or Email",
    "Change Billing Mode or Method",
    "Claim",
    "Cost/Fees",
    "Coupon",
    "Coverage",
    "Customer Service Representative",
    "Feature Benefits",
    "Giro",
    "Maturity",
    "Nob Assignment",
    "Policy Loan",
    "Premium",
    "Reinstatement",
    "Surrender Termination",
    "Website",
)


@dataclass(frozen=True)
class RetryPolicy:
    """How one model request is retried.

    A reply is retried when it is not usable. Rate limits (HTTP 429) wait
    ``backoff_base_s * backoff_factor ** (attempt - 1)`` seconds, capped at
    ``backoff_cap_s``, plus up to ``jitter`` of that; a 401 asks the client to
    refresh its credentials; a malformed reply raises the seed by one; any
    other failure, including a dropped connection, waits ``other_wait_s``. With
    ``new_seed_after_error`` any other error reply raises the seed too: at
    temperature 0 an unchanged request would fail in the same way again.
    """

    max_attempts: int = 3
    first_seed: int = 42
    backoff_base_s: float = 60.0
    backoff_factor: float = 3.0
    backoff_cap_s: float = 540.0
    jitter: float = 0.1
    other_wait_s: float = 3.0
    new_seed_after_error: bool = False
    on_error: str = "keep"  # "keep": row kept with its error; "raise": fail the job


EXTRACT_POLICY = RetryPolicy(max_attempts=3, on_error="keep")
GROUP_POLICY = RetryPolicy(max_attempts=3, new_seed_after_error=True, on_error="raise")
LABEL_POLICY = RetryPolicy(max_attempts=10, new_seed_after_error=True, on_error="raise")


@dataclass(frozen=True)
class ModelSettings:
    """Chat request settings of one model stage."""

    model: str = "chat-mini"
    temperature: float = 0.0
    max_tokens: int = 1000


@dataclass(frozen=True)
class TaxonomyConfig:
    """Everything a taxonomy run depends on.

    Day keys are integers in yyyyMMdd form, both ends inclusive.
    """

    start_day: int = 20251001
    end_day: int = 20251231
    languages: tuple[str, ...] = ("English",)
    level1: tuple[str, ...] = DEFAULT_LEVEL1
    sample_size: int | None = None  # calls sent to the model; None = all
    sample_method: str = "head"  # "head": earliest calls; "hash": even spread
    sample_seed: int = 1234
    min_support: int = 2
    max_topics: int = 300
    max_threshold: int = 100
    chunk_size: int | None = None  # candidates per grouping prompt; None = whole category
    distinct_merge: str = "keep"  # "keep": highest count wins; "sum": counts add up
    request_parallelism: int = 8  # partitions sending model requests, per stage
    requests_per_partition: int = 1  # requests in flight per partition; total = product
    extract_model: ModelSettings = field(default_factory=lambda: ModelSettings(max_tokens=1000))
    group_model: ModelSettings = field(default_factory=lambda: ModelSettings(max_tokens=16384))
    label_model: ModelSettings = field(default_factory=lambda: ModelSettings(max_tokens=16384))
    # Prompt templates; None uses the defaults in calltopics.prompts. Example
    # topic paths, if any, are listed in the extraction prompt.
    extract_template: str | None = None
    group_template: str | None = None
    label_template: str | None = None
    extract_examples: tuple[str, ...] = ()
    extract_policy: RetryPolicy = EXTRACT_POLICY
    group_policy: RetryPolicy = GROUP_POLICY
    label_policy: RetryPolicy = LABEL_POLICY

    def with_level1(self, names) -> "TaxonomyConfig":
        return replace(self, level1=tuple(names))

    def fingerprint(self) -> str:
        """Short stable digest of the settings, used to key stored stages."""
        import hashlib

        return hashlib.md5(repr(self).encode("utf-8")).hexdigest()[:12]
