"""The staged taxonomy job: calls to a published topic list.

Stages, each stored whole under one stage folder before the next reads it:

``extraction``   prepared (and sampled) calls with their extracted topics
``candidates``   numbered candidate topics, so ids cannot move between the
                 grouping requests and the resolution of their replies
``groups``       the grouping replies, one per category (chunk)
``consolidated`` clusters with their summed counts, names and descriptions
``finalized``    one row per topic name, capped by the count threshold

A stage whose write did not finish is rebuilt; a stored one is read back,
so a restarted job sends no request whose answer is already stored. Model
output is stored before anything else touches it, which also keeps Spark
from evaluating a model call twice.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from calltopics.config import TaxonomyConfig
from calltopics.operators import calls as call_ops
from calltopics.operators import consolidate as cons
from calltopics.operators import finalize as fin
from calltopics.operators import profiles
from calltopics.operators.extraction import extract_topics
from calltopics.operators.inference import ModelClient
from calltopics.operators.replies import extract_from_log
from calltopics.operators.topics import candidate_topics, explode_topics, topic_frequency
from calltopics.plans.inputs import DEFAULT, config_for
from calltopics.plans.replies import store_counted
from calltopics.session import fresh_dir, run_dir, source_key
from calltopics.sources import exports
from calltopics.sources.stages import note_counts, read_stage, stage_exists, store, store_counted as store_rows, write_stage
from calltopics.sources.tables import files_key, read_call_meta, read_call_text, read_extract_replies

log = logging.getLogger(__name__)

ClientFactory = Callable[[], ModelClient]


@dataclass(frozen=True)
class Stages:
    """Locations of one run's stored stages and exports, below one root folder."""

    root: str
    # Where model replies are kept; runs over other data can share the folder.
    replies: str | None = None

    def _at(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def extraction(self) -> str:
        return self._at("extraction")

    @property
    def call_keys(self) -> str:
        """(data_date, contact_id) of every prepared call, stored with the extraction."""
        return self._at("extraction_keys")

    @property
    def candidates(self) -> str:
        return self._at("candidates")

    @property
    def groups(self) -> str:
        return self._at("groups")

    def replies_of(self, step: str) -> str:
        """Raw replies of one model step, stored before they are parsed."""
        return f"{self.replies or self.root}/{step}_replies"

    @property
    def consolidated(self) -> str:
        return self._at("consolidated")

    @property
    def finalized(self) -> str:
        return self._at("finalized")

    @property
    def tags(self) -> str:
        return self._at("tags")

    @property
    def report(self) -> str:
        return self._at("report")

    @property
    def counts(self) -> str:
        """Ledger of the rows and successful requests of each stage."""
        return self._at("counts")


def default_stages(spark: SparkSession, source_dir: str, config: TaxonomyConfig, job: str) -> Stages:
    """Stage folder below the shared folder, keyed by input folder, settings and input files.

    Changed input gets new stages, which still share the model replies.
    """
    root = run_dir(spark, "taxonomy", job, source_key(source_dir), config.fingerprint())
    return Stages(f"{root}/{files_key(spark, source_dir)}", root)


# Stage 1 and 2 -------------------------------------------------------------


def report_calls(keys: DataFrame, sample_size: int | None) -> None:
    """Logs daily volumes before sampling and the sample's coverage.

    ``keys`` holds one (data_date, contact_id) row per prepared call. The
    sample always holds min(sample_size, calls) rows, so its coverage follows
    from the total.
    """
    total = 0
    # At most one row per day reaches the driver; it is sorted there.
    for row in sorted(profiles.daily_volume(keys).collect(), key=lambda r: r["data_date"]):
        total += row["n_calls"]
        log.info("calls on %s (%s): %s", row["data_date"], row["weekday"], row["n_calls"])
    sampled = total if sample_size is None else min(sample_size, total)
    pct = round(100.0 * sampled / total, 2) if total else None
    log.info("sampled %s of %s prepared calls (%s%%)", sampled, total, pct)


def generate_topics(
    spark: SparkSession,
    source_dir: str,
    config: TaxonomyConfig = DEFAULT,
    stage_path: str | None = None,
    extract_client: ClientFactory | None = None,
    replies_at: str | None = None,
    counts_at: str | None = None,
) -> DataFrame:
    """Stages 1 and 2: prepare, profile, sample, extract, store.

    Without ``extract_client`` the replies come from the input's reply log,
    restricted to the sampled calls; with one, each sampled call is sent to
    the model once and the attempts are stored next to the stage. Replies are
    kept under ``replies_at`` (default: next to the stage) and used again.
    ``counts_at`` names the ledger that notes the stage's counts.
    """
    calls = call_ops.prepare_calls(read_call_meta(spark, source_dir), read_call_text(spark, source_dir), config)
    path = stage_path or fresh_dir(spark, "extraction")
    # The narrow keys are stored once; the report and the sample cut read them
    # instead of the transcripts.
    keys = store(calls.select("data_date", "contact_id"), f"{path}_keys")
    report_calls(keys, config.sample_size)
    sampled = calls
    if config.sample_size is not None:
        sampled = call_ops.sample_calls(calls, config.sample_size, config.sample_method, config.sample_seed, keys)
    if extract_client is None:
        replies = read_extract_replies(spark, source_dir)
        if config.sample_size is not None:
            # The sample is at most sample_size rows, so its ids are safe to broadcast.
            ids = F.broadcast(sampled.select("contact_id").distinct())
            replies = replies.join(ids, "contact_id", "left_semi")
        stage = extract_from_log(sampled, replies)
    else:
        stage, attempts = extract_topics(sampled, extract_client, config, replies_at=replies_at or f"{path}_replies")
        write_stage(attempts, f"{path}_log")
    return store_counted(stage, path, "extraction", counts_at)


# Stages 3 to 5 -------------------------------------------------------------


def store_checked(
    df: DataFrame, path: str, name: str, on_error: str, stages: Stages | None = None
) -> tuple[DataFrame, int]:
    """Stores a model stage derived from stored replies, failing if a request got no usable reply.

    Failures are counted before the write (``df`` reads stored replies, so
    this sends nothing). With ``on_error='raise'`` a failing stage is written
    to ``path + '_failed'`` for inspection, never to ``path``, so a restart
    does not take it for a finished stage. The counts go to the ledger of
    ``stages``. Returns the stored copy and its row count.
    """
    counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("status_code").isNull()).alias("failed")).first()
    rows, failed = int(counts["rows"]), int(counts["failed"])
    log.info("%s: %s of %s requests succeeded", name, rows - failed, rows)
    if failed and on_error == "raise":
        write_stage(df, f"{path}_failed")
        raise RuntimeError(f"{name}: {failed} requests got no usable reply; stored at {path}_failed")
    write_stage(df, path)
    if stages:
        note_counts(df.sparkSession, stages.counts, name, rows, rows - failed)
    return read_stage(df.sparkSession, path), rows


def consolidate_stage(
    spark: SparkSession,
    extraction: DataFrame,
    stages: Stages,
    group_client: ClientFactory,
    label_client: ClientFactory,
    config: TaxonomyConfig,
) -> DataFrame:
    """Stages 3 to 5 over a stored extraction stage; stores and returns the consolidated stage."""
    candidates, n_candidates = store_rows(
        candidate_topics(topic_frequency(explode_topics(extraction)), config.level1, config.min_support),
        stages.candidates,
    )
    return group_and_label(candidates, stages, group_client, label_client, config, stages.consolidated, n_candidates)


def group_and_label(
    candidates: DataFrame,
    stages: Stages,
    group_client: ClientFactory,
    label_client: ClientFactory,
    config: TaxonomyConfig,
    labelled_at: str,
    n_candidates: int,
) -> DataFrame:
    """Stages 4 and 5 over stored candidates; stores the labelled clusters at ``labelled_at`` and returns them."""
    spark = candidates.sparkSession
    if stage_exists(spark, stages.groups):
        groups, n_groups = read_stage(spark, stages.groups), "reused"
    else:
        groups, n_groups = store_checked(
            cons.group_topics(candidates, group_client, config, replies_at=stages.replies_of("group")),
            stages.groups,
            "grouping",
            config.group_policy.on_error,
            stages,
        )
    clusters = cons.rollup_clusters(groups.where(F.col("status_code").isNotNull()), candidates, config.chunk_size)
    labelled = cons.label_clusters(clusters, label_client, config, replies_at=stages.replies_of("label"))
    stored, n_clusters = store_checked(
        labelled.drop("chunk", "error", "n_attempts"), labelled_at, "labelling", config.label_policy.on_error, stages
    )
    log.info("candidates: %s, categories: %s, clusters: %s", n_candidates, n_groups, n_clusters)
    return stored


def consolidate_topics(
    spark: SparkSession,
    extraction_path: str,
    group_client: ClientFactory,
    label_client: ClientFactory,
    config: TaxonomyConfig = DEFAULT,
    stages: Stages | None = None,
) -> DataFrame:
    """The second flow: reload stored extractions, then count, group and label them."""
    stages = stages or Stages(fresh_dir(spark, "consolidation"))
    return consolidate_stage(spark, read_stage(spark, extraction_path), stages, group_client, label_client, config)


# Stage 6 -------------------------------------------------------------------


def finalize_stage(consolidated: DataFrame, stages: Stages, config: TaxonomyConfig) -> DataFrame:
    """Distinct names, threshold, store, then publish the tag list and the report."""
    obs = Observation("final")
    capped = fin.finalize_topics(consolidated, config.max_topics, config.max_threshold, config.distinct_merge)
    write_stage(
        capped.observe(
            obs, F.count(F.lit(1)).alias("rows"), F.min("threshold").alias("threshold"), F.min("cap_met").alias("cap_met")
        ),
        stages.finalized,
    )
    metrics = obs.get
    note_counts(consolidated.sparkSession, stages.counts, "final", metrics["rows"])
    log.info("final topics: %s, threshold %s, cap met: %s", metrics["rows"], metrics["threshold"], metrics["cap_met"])
    final = read_stage(consolidated.sparkSession, stages.finalized)
    publish(final, stages)
    return final


def publish(final: DataFrame, stages: Stages) -> None:
    """Writes the tag list and the spreadsheet report of the final topics."""
    exports.export_tags(final, stages.tags)
    exports.export_report(final, stages.report)


# The whole job -------------------------------------------------------------


def build_taxonomy(
    spark: SparkSession,
    source_dir: str,
    group_client: ClientFactory,
    label_client: ClientFactory,
    config: TaxonomyConfig | None = None,
    stages: Stages | None = None,
    extract_client: ClientFactory | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Raw call tables to the published taxonomy, resuming from stored stages.

    ``stop_after`` ('extraction' or 'consolidated') ends the run early, as an
    interrupted run would; calling again with the same ``stages`` resumes.
    """
    config = config or config_for(spark, source_dir)
    stages = stages or default_stages(spark, source_dir, config, "build")
    if stage_exists(spark, stages.extraction):
        extraction = read_stage(spark, stages.extraction)
        log.info("extraction stage reused from %s", stages.extraction)
    else:
        extraction = generate_topics(
            spark, source_dir, config, stages.extraction, extract_client, stages.replies_of("extraction"), stages.counts
        )
    if stop_after == "extraction":
        return extraction
    if stage_exists(spark, stages.consolidated):
        consolidated = read_stage(spark, stages.consolidated)
        log.info("consolidated stage reused from %s", stages.consolidated)
    else:
        consolidated = consolidate_stage(spark, extraction, stages, group_client, label_client, config)
    if stop_after == "consolidated":
        return consolidated
    if stage_exists(spark, stages.finalized):
        final = read_stage(spark, stages.finalized)
        publish(final, stages)
    else:
        final = finalize_stage(consolidated, stages, config)
    return final.select(*fin.FINAL_COLUMNS)


def stage_counts(
    spark: SparkSession,
    source_dir: str,
    group_client: ClientFactory,
    label_client: ClientFactory,
    config: TaxonomyConfig | None = None,
    stages: Stages | None = None,
) -> DataFrame:
    """Row counts of every stage of a taxonomy run, zero counts included."""
    config = config or config_for(spark, source_dir)
    stages = stages or Stages(fresh_dir(spark, "counts"))
    final = build_taxonomy(spark, source_dir, group_client, label_client, config, stages)
    extraction = read_stage(spark, stages.extraction)
    parts = [
        ("calls", read_stage(spark, stages.call_keys)),
        ("sampled", extraction),
        ("extracted", extraction.where("succeeded")),
        ("mentions", explode_topics(extraction).where(F.col("topic").isNotNull())),
        ("candidates", read_stage(spark, stages.candidates)),
        ("categories", read_stage(spark, stages.groups)),
        ("clusters", read_stage(spark, stages.consolidated)),
        ("final", final),
    ]
    tagged = None
    for i, (name, df) in enumerate(parts):
        one = df.select(F.lit(i).alias("_i"), F.lit(name).alias("stage"))
        tagged = one if tagged is None else tagged.unionByName(one)
    names = spark.createDataFrame([(i, n) for i, (n, _) in enumerate(parts)], "_i int, stage string")
    counted = tagged.groupBy("_i").agg(F.count(F.lit(1)).alias("n_rows"))
    return names.join(counted, "_i", "left").select(
        "stage", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")
    )
