"""Stage 2: topic extraction, one model request per prepared call.

``build_extract_requests`` writes the chat request of every call.
``extract_topics`` sends them through a caller-supplied client with retries,
and ``extract_from_log`` rebuilds the same stage from a reply log without
sending anything. Both decide a call's outcome by its highest attempt.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltopics.config import TaxonomyConfig
from calltopics.operators.calls import fill_missing_text
from calltopics.operators.inference import ModelClient, attempts_as_log, chat_request, run_requests
from calltopics.operators.replies import call_outcomes, extract_from_log
from calltopics.prompts import LANGUAGE_TOKEN, extract_template

__all__ = ["build_extract_requests", "extract_topics", "extract_from_log"]


def build_extract_requests(
    calls: DataFrame, config: TaxonomyConfig = TaxonomyConfig(), keep: Sequence[str] = ()
) -> DataFrame:
    """The chat request of each prepared call: instructions in its language, transcript as user message.

    ``keep`` names further columns of ``calls`` to carry along.
    """
    settings = config.extract_model
    template = extract_template(config.level1, config.extract_template, config.extract_examples)
    system = F.replace(F.lit(template), F.lit(LANGUAGE_TOKEN), F.col("language"))
    user = F.col("transcript")
    return calls.select(
        "contact_id",
        "data_date",
        *keep,
        system.alias("system_prompt"),
        user.alias("user_content"),
        F.lit(float(settings.temperature)).alias("temperature"),
        F.lit(int(config.extract_policy.first_seed)).alias("seed"),
        F.lit(int(settings.max_tokens)).alias("max_tokens"),
        chat_request(
            system, user, settings.model, settings.temperature, settings.max_tokens, config.extract_policy.first_seed
        ).alias("request_json"),
    )


def extract_topics(
    calls: DataFrame,
    client_factory: Callable[[], ModelClient],
    config: TaxonomyConfig = TaxonomyConfig(),
    sleep=None,
    replies_at: str | None = None,
    context: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Sends one request per distinct (call, language, transcript).

    Returns ``(stage, log)``: the extraction stage rows for ``calls`` and the
    reply log of every attempt. ``replies_at`` names the folder that keeps the
    raw replies; both results derive from them, so no later action, lost
    executor or restart sends an answered request again. Without it the replies
    are only cached, which suits small runs and tests.
    ``context`` (contact_id, context JSON text) reaches the client with each
    request of that call, as the request's ``_context`` entry.
    """
    keyed = fill_missing_text(calls).withColumn("request_key", F.md5(F.concat_ws("\u0000", "language", "transcript")))
    requests = build_extract_requests(keyed.dropDuplicates(["contact_id", "request_key"]), config, ("request_key",))
    kwargs = {} if sleep is None else {"sleep": sleep}
    if context is not None:
        requests = requests.join(context.withColumnRenamed(context.columns[1], "_context"), "contact_id", "left")
        kwargs["context_col"] = "_context"
    sent = run_requests(
        requests,
        ["contact_id", "request_key"],
        client_factory,
        config.extract_policy,
        config.request_parallelism,
        required_keys=("short_summary", "topics_generated"),
        per_partition=config.requests_per_partition,
        replies_at=replies_at,
        **kwargs,
    )
    if replies_at is None:
        sent = sent.persist()
    log = attempts_as_log(sent, ["contact_id", "request_key"])
    outcomes = call_outcomes(log, keys=("contact_id", "request_key"))
    joined = keyed.join(outcomes, ["contact_id", "request_key"], "left")
    return _finish(joined), log.drop("request_key")


def _finish(joined: DataFrame) -> DataFrame:
    return joined.select(
        "data_date",
        "contact_id",
        "language",
        "transcript",
        "status_code",
        F.coalesce(F.col("succeeded"), F.lit(False)).alias("succeeded"),
        F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
        F.coalesce(F.col("error"), F.when(F.col("attempts").isNull(), F.lit("no request sent"))).alias("error"),
        "short_summary",
        "topics",
    )
