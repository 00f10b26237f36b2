"""Jobs around the published taxonomy that need a model for grouping and labelling.

``publish_taxonomy`` runs the whole job for any number of calls: no grouping
request lists more than ``chunk_size`` topics. ``refresh_taxonomy`` renews what is
published, and ``tag_calls_with_taxonomy`` puts it to use.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltopics.config import TaxonomyConfig
from calltopics.functions.topics import split_topic_path
from calltopics.operators import published as pub
from calltopics.operators import saved_runs as runs
from calltopics.operators.consolidate import chunked_candidates, label_clusters, recluster_until_stable
from calltopics.operators.finalize import FINAL_COLUMNS
from calltopics.operators.ordering import number_rows
from calltopics.operators.topics import candidate_topics, explode_topics, topic_frequency
from calltopics.plans.inputs import config_for, extracted
from calltopics.plans.taxonomy import (
    ClientFactory,
    Stages,
    consolidate_stage,
    default_stages,
    finalize_stage,
    generate_topics,
    group_and_label,
    store_checked,
)
from calltopics.session import fresh_dir
from calltopics.sources import exports
from calltopics.sources.stages import current_version, note_counts, read_stage, replace_version, stage_exists, store, store_counted

log = logging.getLogger(__name__)
# Topics that one grouping request lists at most.
_CHUNK = 200
_ANY_DAY = {"start_day": -(1 << 31), "end_day": (1 << 31) - 1}


def consolidate_in_chunks(
    extraction: DataFrame, stages: Stages, group_client: ClientFactory, label_client: ClientFactory, config: TaxonomyConfig
) -> DataFrame:
    """Stages 3 to 5 with bounded grouping requests; stores and returns the consolidated stage.

    Clusters are grouped again until like topics have met, whatever chunk they
    started in. Each final cluster is then labelled once, from all its topics.
    """
    frequency = topic_frequency(explode_topics(extraction))
    candidates, n = store_counted(candidate_topics(frequency, config.level1, config.min_support), stages.candidates)
    note_counts(extraction.sparkSession, stages.counts, "candidates", n)
    clusters = recluster_until_stable(
        candidates, group_client, None, replace(config, chunk_size=config.chunk_size or _CHUNK),
        lambda df, name: store(df, f"{stages.groups}_rounds/{name}"),
    )
    whole = store(pub.whole_clusters(clusters, candidates), stages.groups)
    labelled = label_clusters(whole, label_client, config, replies_at=stages.replies_of("label"))
    stored, _ = store_checked(
        labelled.drop("chunk", "error", "n_attempts"), stages.consolidated, "labelling", config.label_policy.on_error, stages
    )
    return stored


def publish_taxonomy(
    spark: SparkSession,
    source_dir: str,
    group_client: ClientFactory,
    label_client: ClientFactory,
    config: TaxonomyConfig | None = None,
    stages: Stages | None = None,
    extract_client: ClientFactory | None = None,
) -> DataFrame:
    """All prepared calls to published topic files in topic order.

    ``source_dir`` may name catalog tables (``catalog:<database>``). Without
    ``extract_client`` the replies come from the reply log. Finished stages of the
    same input and settings are used again; changed input starts anew. Returns the
    published topics with their ``position`` by (topic, language).
    """
    config = config or config_for(spark, source_dir)
    stages = stages or default_stages(spark, source_dir, config, "publish")
    if not stage_exists(spark, stages.extraction):
        generate_topics(spark, source_dir, config, stages.extraction, extract_client, stages.replies_of("extraction"), stages.counts)
    if not stage_exists(spark, stages.consolidated):
        extraction = read_stage(spark, stages.extraction)
        consolidate_in_chunks(extraction, stages, group_client, label_client, config)
    final = finalize_stage(read_stage(spark, stages.consolidated), stages, config)
    return number_rows(final, ["topic", "language"], name="position").select("position", *FINAL_COLUMNS)


def refresh_taxonomy(
    spark: SparkSession,
    extraction: DataFrame,
    published_at: str,
    group_client: ClientFactory,
    label_client: ClientFactory,
    config: TaxonomyConfig,
    stages: Stages | None = None,
) -> DataFrame:
    """Replaces the published taxonomy by one over ``extraction``, keeping names in use.

    ``published_at`` is the versioned stage of the published topics. The new tag
    list is written next to the new stages. Returns what became of every topic.
    """
    stages = stages or Stages(fresh_dir(spark, "refresh"))
    published = read_stage(spark, current_version(spark, published_at))
    labelled = consolidate_stage(spark, extraction, stages, group_client, label_client, config)
    spellings = pub.topic_spellings(labelled, read_stage(spark, stages.candidates))
    changes = store(
        pub.refresh_topics(published, labelled, spellings, config.max_topics, config.max_threshold), f"{stages.root}/changes"
    )
    staying = changes.where("status != 'retired'").select("*", *split_topic_path(F.col("topic")))
    final = replace_version(staying.select(*FINAL_COLUMNS), published_at)
    exports.export_tags(final, stages.tags)
    for row in changes.groupBy("status").count().collect():  # at most three
        log.info("%s topics %s", row["count"], row["status"])
    return changes.drop("threshold", "cap_met")


def tag_calls_with_taxonomy(
    spark: SparkSession,
    source_dir: str,
    group_client: ClientFactory,
    label_client: ClientFactory,
    config: TaxonomyConfig | None = None,
    stages: Stages | None = None,
) -> DataFrame:
    """Every call in the configured languages, of any day, with the published topics it raises; stored.

    The taxonomy is read from ``stages`` and built first if it is not there. It
    covers the configured period only.
    """
    config = config or config_for(spark, source_dir)
    stages = stages or Stages(fresh_dir(spark, "tagged"))
    if not stage_exists(spark, stages.finalized):
        extraction = store(extracted(spark, source_dir, config), stages.extraction)
        finalize_stage(consolidate_stage(spark, extraction, stages, group_client, label_client, config), stages, config)
    spellings = pub.topic_spellings(read_stage(spark, stages.consolidated), read_stage(spark, stages.candidates))
    calls = extracted(spark, source_dir, replace(config, **_ANY_DAY)).select("contact_id", "data_date", "language", "topics")
    return store(pub.tag_calls(calls, read_stage(spark, stages.finalized), spellings), f"{stages.root}/tagged_calls")


def merge_saved_runs(lists: DataFrame, groups: DataFrame, labelled: DataFrame, merged_at: str) -> DataFrame:
    """Merges the labelled clusters of all earlier runs into one taxonomy, the new version at ``merged_at``.

    ``lists`` are the topic lists that those runs grouped, ``groups`` the clusters
    replied for each, and ``labelled`` the clusters with their labels.
    """
    root = fresh_dir(lists.sparkSession, "merge-runs")
    merged = runs.merge_clusters(labelled, runs.cluster_spellings(groups, lists), lambda df, name: store(df, f"{root}/{name}"))
    return replace_version(merged, merged_at)


def consolidate_with_saved_runs(
    extraction: DataFrame,
    saved: DataFrame,
    group_client: ClientFactory,
    label_client: ClientFactory,
    config: TaxonomyConfig,
    stages: Stages | None = None,
) -> DataFrame:
    """Stages 3 to 5, where only topics that no earlier run has settled are sent to the model.

    ``extraction`` is the stored extraction stage, ``saved`` the result of
    ``merge_saved_runs``. Stores and returns the consolidated stage.
    """
    spark = extraction.sparkSession
    stages = stages or Stages(fresh_dir(spark, "saved-runs"))
    frequency = topic_frequency(explode_topics(extraction))
    candidates, n = store_counted(candidate_topics(frequency, config.level1, config.min_support), stages.candidates)
    note_counts(spark, stages.counts, "candidates", n)
    matched = store(runs.match_saved(candidates, saved), f"{stages.root}/matched")
    unknown, n_unknown = store_counted(matched.where("saved_topic IS NULL").drop("saved_topic"), f"{stages.root}/unknown")
    note_counts(spark, stages.counts, "unknown", n_unknown)
    log.info("%s of %s candidates are known from earlier runs", n - n_unknown, n)
    labelled = group_and_label(unknown, stages, group_client, label_client, config, f"{stages.root}/labelled", n_unknown)
    spellings = pub.topic_spellings(labelled, chunked_candidates(unknown, config.chunk_size))
    topics, n_topics = store_counted(runs.with_saved_topics(matched, saved, labelled, spellings), stages.consolidated)
    note_counts(spark, stages.counts, "consolidated", n_topics)
    return topics
