"""Stages 4 and 5: grouping candidate topics into clusters and naming them.

Each (language, level-1) category's numbered candidates go to the model as
one list (or as chunks of ``chunk_size``), which answers with clusters of
ids. Ids resolve back to candidates of the same category only; each cluster
then goes to the model once more to be named and described. Model replies
are parsed in the JVM; a request that never gets a usable reply is kept
with its error so the caller can fail the job after storing what it paid for.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltopics.config import ModelSettings, RetryPolicy, TaxonomyConfig
from calltopics.functions.replies import (
    GROUP_CONTENT_SCHEMA,
    LABEL_CONTENT_SCHEMA,
    computed_once,
    envelope,
    parse_content,
    reply_content,
)
from calltopics.functions.topics import ANY_SPACE, format_indexed_topic, ordered_join, topic_level
from calltopics.operators.inference import ModelClient, chat_request, run_requests
from calltopics.operators.ordering import number_rows
from calltopics.operators.topics import index_topics_by_category
from calltopics.prompts import GROUP_TEMPLATE, LABEL_TEMPLATE, LANGUAGE_TOKEN

LABEL_COLUMNS = [
    "language",
    "source_level1",
    "member_ids",
    "topic_list",
    "n",
    "status_code",
    "topic",
    "description",
]


def chunked_candidates(
    candidates: DataFrame, chunk_size: int | None, order_col: str = "topic", shift: int = 0
) -> DataFrame:
    """Candidates with the id and chunk their grouping prompt uses.

    Without chunking, ids are the candidates' own topic_id and every category
    is one chunk (0). With chunking, ids are renumbered within the category in
    ``order_col`` order (then topic) and chunk = (id - 1 + shift) div chunk_size.
    """
    if chunk_size is None:
        return candidates.withColumn("chunk", F.lit(0))
    if order_col == "topic":
        local = index_topics_by_category(candidates)
    else:
        local = number_rows(
            candidates.select("language", "level1", "topic", order_col),
            [order_col, "topic"],
            partition_cols=["language", "level1"],
            name="topic_id",
        ).drop(order_col)
    return (
        candidates.drop("topic_id")
        .join(local, ["language", "level1", "topic"])
        .withColumn("chunk", F.floor((F.col("topic_id") - 1 + F.lit(shift)) / F.lit(chunk_size)).cast("int"))
    )


def pack_topic_lists(
    candidates: DataFrame, chunk_size: int | None = None, order_col: str = "topic", shift: int = 0
) -> DataFrame:
    """One numbered topic list per (language, level1, chunk), lines in id order."""
    rows = chunked_candidates(candidates, chunk_size, order_col, shift)
    return rows.groupBy("language", "level1", "chunk").agg(
        ordered_join(F.col("topic_id"), format_indexed_topic(F.col("topic_id"), F.col("topic"))).alias("topic_list"),
        F.count(F.lit(1)).alias("n_topics"),
    )


def _reply_status(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("status_code", F.when(F.col("_content").isNotNull(), F.col("last_status").cast("string")))


def _error() -> Column:
    status = F.coalesce(F.col("last_status").cast("string"), F.lit("none"))
    return F.when(F.col("status_code").isNull(), F.concat(F.lit("no usable reply, http "), status))


def _ask(
    rows: DataFrame, keys: Sequence[str], system: Column, settings: ModelSettings, policy: RetryPolicy, config: TaxonomyConfig,
    required_key: str, client_factory: Callable[[], ModelClient], sleep, replies_at: str | None, context_col: str | None,
) -> DataFrame:
    """Sends each row's ``topic_list`` behind the ``system`` message."""
    extra = [context_col] if context_col else []
    request = chat_request(
        system, F.col("topic_list"), settings.model, settings.temperature, settings.max_tokens, policy.first_seed
    )
    kwargs = {} if sleep is None else {"sleep": sleep}
    return run_requests(
        rows.select(*keys, request.alias("request_json"), *extra), keys, client_factory, policy, config.request_parallelism,
        required_keys=(required_key,), per_partition=config.requests_per_partition, replies_at=replies_at,
        context_col=context_col, **kwargs,
    )


def group_lists(
    lists: DataFrame,
    keys: Sequence[str],
    client_factory: Callable[[], ModelClient],
    config: TaxonomyConfig = TaxonomyConfig(),
    sleep=None,
    replies_at: str | None = None,
    context_col: str | None = None,
) -> DataFrame:
    """Clusters of like topics, one model request per numbered ``topic_list``.

    Columns: ``keys``, clusters (id lists as replied), status_code ('200' on
    success, else NULL), error, n_attempts. ``replies_at``, if given, names the
    folder that keeps the raw replies; ``context_col`` reaches the client only.
    """
    system = F.lit(config.group_template or GROUP_TEMPLATE)
    sent = _ask(
        lists, keys, system, config.group_model, config.group_policy, config, "index_consolidated", client_factory, sleep,
        replies_at, context_col,
    )
    content = parse_content(reply_content(envelope(F.col("last_body"))), GROUP_CONTENT_SCHEMA)
    return _reply_status(sent.select("*", computed_once(content).alias("_content"))).select(
        *keys,
        F.col("_content.index_consolidated").alias("clusters"),
        "status_code",
        _error().alias("error"),
        F.size("attempts").alias("n_attempts"),
    )


def group_topics(
    candidates: DataFrame,
    client_factory: Callable[[], ModelClient],
    config: TaxonomyConfig = TaxonomyConfig(),
    sleep=None,
    order_col: str = "topic",
    shift: int = 0,
    replies_at: str | None = None,
) -> DataFrame:
    """Clusters of like candidates, one model request per category chunk; see ``group_lists``."""
    lists = pack_topic_lists(candidates, config.chunk_size, order_col, shift)
    return group_lists(lists, ["language", "level1", "chunk"], client_factory, config, sleep, replies_at)


def numbering_faults(clusters: Column, n_topics: Column) -> list[Column]:
    """How many topics of a list a grouping reply left out, repeated, and made up."""
    ids = F.flatten(clusters)
    known = F.filter(ids, lambda i: i.between(1, n_topics))
    return [
        (n_topics - F.size(F.array_distinct(known))).alias("n_omitted"),
        (F.size(known) - F.size(F.array_distinct(known))).alias("n_repeated"),
        (F.size(ids) - F.size(known)).alias("n_unknown"),
    ]


def cluster_members(groups: DataFrame) -> DataFrame:
    """One row per member occurrence: language, source_level1, chunk, member_ids, topic_id."""
    clusters = groups.select(
        "language", F.col("level1").alias("source_level1"), "chunk", F.explode("clusters").alias("member_ids")
    )
    return clusters.select("*", F.explode("member_ids").alias("topic_id"))


def rollup_clusters(groups: DataFrame, candidates: DataFrame, chunk_size: int | None = None) -> DataFrame:
    """Each cluster's member ids resolved to candidates of its own category, counts summed.

    Unknown ids are dropped; a repeated id counts each time. topic_list joins
    the resolved topics by newline in ascending id order.
    """
    numbered = chunked_candidates(candidates, chunk_size).select(
        "language", F.col("level1").alias("source_level1"), "chunk", "topic_id", "topic", "n"
    )
    resolved = cluster_members(groups).join(numbered, ["language", "source_level1", "chunk", "topic_id"])
    return resolved.groupBy("language", "source_level1", "chunk", "member_ids").agg(
        ordered_join(F.col("topic_id"), F.col("topic")).alias("topic_list"),
        F.sum("n").cast("long").alias("n"),
    )


def label_clusters(
    clusters: DataFrame,
    client_factory: Callable[[], ModelClient],
    config: TaxonomyConfig = TaxonomyConfig(),
    sleep=None,
    replies_at: str | None = None,
    keys: Sequence[str] = ("language", "source_level1", "chunk", "member_ids"),
    context_col: str | None = None,
) -> DataFrame:
    """One topic path and description per cluster, in the cluster's language.

    ``keys`` identify a cluster. ``replies_at``, if given, names the folder that
    keeps the raw replies, so a restart can reuse them instead of asking again.
    ``context_col`` reaches the client only.
    """
    system = F.replace(F.lit(config.label_template or LABEL_TEMPLATE), F.lit(LANGUAGE_TOKEN), F.col("language"))
    sent = _ask(
        clusters, keys, system, config.label_model, config.label_policy, config, "topic_consolidated", client_factory, sleep,
        replies_at, context_col,
    )
    content = parse_content(reply_content(envelope(F.col("last_body"))), LABEL_CONTENT_SCHEMA)
    parsed = _reply_status(sent.select("*", computed_once(content).alias("_content"))).select(
        *keys,
        "status_code",
        F.col("_content.topic_consolidated").alias("topic"),
        F.coalesce(F.col("_content.topic_description"), F.col("_content.topics_description")).alias("description"),
        _error().alias("error"),
        F.size("attempts").alias("n_attempts"),
    )
    return clusters.join(parsed, list(keys), "left")


def audit_clusters(groups: DataFrame, candidates: DataFrame, chunk_size: int | None = None) -> DataFrame:
    """Ids a grouping reply omitted, repeated, or that match no candidate of its category.

    Columns: language, level1, chunk, topic_id, issue ('omitted', 'repeated',
    'unknown'), occurrences.
    """
    seen = (
        cluster_members(groups)
        .groupBy("language", F.col("source_level1").alias("level1"), "chunk", "topic_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    known = chunked_candidates(candidates, chunk_size).select(
        "language", "level1", "chunk", "topic_id", F.lit(True).alias("known")
    )
    asked = groups.select("language", "level1", "chunk").distinct()
    known = known.join(asked, ["language", "level1", "chunk"], "left_semi")
    both = seen.join(known, ["language", "level1", "chunk", "topic_id"], "full_outer")
    issue = (
        F.when(F.col("occurrences").isNull(), F.lit("omitted"))
        .when(F.col("known").isNull(), F.lit("unknown"))
        .when(F.col("occurrences") > 1, F.lit("repeated"))
    )
    return both.select(
        "language", "level1", "chunk", "topic_id", issue.alias("issue"),
        F.coalesce(F.col("occurrences"), F.lit(0)).alias("occurrences"),
    ).where(F.col("issue").isNotNull())


def _label_order(topic):
    """Sort key that puts labels with the same levels 2 and 3 side by side, whatever their spacing or case."""
    def norm(c):
        return F.regexp_replace(F.lower(c), ANY_SPACE + "+", " ")

    return F.concat_ws("\u0000", norm(topic_level(topic, 2)), norm(topic_level(topic, 3)), topic)


def _as_candidates(clusters: DataFrame) -> DataFrame:
    """Cluster labels as grouping candidates carrying their cluster's count and members."""
    return clusters.select(
        F.lit(0).cast("long").alias("topic_id"),
        "language",
        "level1",
        topic_level(F.col("topic"), 2).alias("level2"),
        topic_level(F.col("topic"), 3).alias("level3"),
        "topic",
        "n",
        "members",
        _label_order(F.col("topic")).alias("_order"),
    )


def recluster_until_stable(
    candidates: DataFrame,
    group_client: Callable[[], ModelClient],
    label_client: Callable[[], ModelClient] | None,
    config: TaxonomyConfig,
    store: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Chunked grouping repeated on cluster labels until no more clusters merge.

    Round 1 groups the candidates in chunks of ``config.chunk_size`` (in topic
    order) and labels every cluster. Each further round treats every label as a
    candidate carrying its cluster's count and members, renumbers the labels per
    category with variants of the same levels side by side, cuts them into chunks,
    groups again, and labels only clusters that merged. Every other round is cut
    half a chunk later, so neighbours on both sides of a cut meet in the next
    round. The loop stops once two such rounds in a row, one with each way to cut,
    have merged nothing. Without ``label_client`` a cluster goes by its smallest
    member. ``store(df, name)`` stores each round's model output before it is used.
    Columns: language, level1, topic, n, members (sorted), rounds.
    """
    chunk = config.chunk_size or 200
    cfg = replace(config, chunk_size=chunk)
    keys = ["language", "source_level1", "chunk", "member_ids"]
    clusters = candidates.select(
        "topic_id", "language", "level1", "level2", "level3", "topic", "n", F.array("topic").alias("members")
    )
    rounds = quiet_rounds = 0
    while quiet_rounds < 2:  # every other round merges clusters, so it ends
        rounds += 1
        first = rounds == 1
        cands = clusters if first else _as_candidates(clusters)
        order_col, shift = "topic" if first else "_order", chunk // 2 if rounds % 2 == 0 else 0
        groups = store(group_topics(cands, group_client, cfg, order_col=order_col, shift=shift), f"groups_{rounds}")
        failed = groups.where(F.col("status_code").isNull()).count()
        if failed:
            # Without its clusters a category would vanish from the result.
            raise RuntimeError(f"grouping round {rounds}: {failed} requests got no usable reply")
        numbered = chunked_candidates(cands, chunk, order_col, shift).select(
            "language", F.col("level1").alias("source_level1"), "chunk", "topic_id", "topic", "n", "members"
        )
        resolved = cluster_members(groups).join(numbered, ["language", "source_level1", "chunk", "topic_id"])
        merged = resolved.groupBy(*keys).agg(
            ordered_join(F.col("topic_id"), F.col("topic")).alias("topic_list"),
            F.sum("n").cast("long").alias("n"),
            F.array_sort(F.flatten(F.collect_list("members"))).alias("members"),
            F.count(F.lit(1)).alias("n_parts"),
            F.min("topic").alias("smallest"),
        )
        merged = store(merged, f"merged_{rounds}")
        several = F.col("n_parts") > 1
        quiet = merged.where(several).isEmpty()
        name = F.col("smallest")
        if label_client is not None:
            to_label = merged if first else merged.where(several)
            labels = label_clusters(to_label.select(*keys, "topic_list"), label_client, cfg).select(*keys, "topic")
            merged, name = merged.join(store(labels, f"labels_{rounds}"), keys, "left"), F.coalesce(F.col("topic"), name)
        columns = ["language", F.col("source_level1").alias("level1"), name.alias("topic"), "n", "members"]
        clusters = store(merged.select(*columns), f"clusters_{rounds}")
        # The first round's order doesn't put like topics side by side.
        quiet_rounds = quiet_rounds + 1 if quiet and not first else 0
    return clusters.withColumn("rounds", F.lit(rounds))
