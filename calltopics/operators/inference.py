"""Distributed model requests with bounded parallelism, retries and back-off.

Requests are built in the JVM as JSON text, spread over ``parallelism``
partitions by a hash of their key (so at most that many requests are in
flight per stage, and a retried task sends the same rows), and sent by a
client that each partition creates once. Every attempt is logged in the
same shape as a reply log: attempt, seed, HTTP status, body, arrival time.

Replies can be kept under a folder. They are then stored batch by batch, and a
request whose text already has a usable reply there is not sent again. Without
such a folder the caller stores the result right after this step; sorting or
counting the unstored result would send every request again.
"""

from __future__ import annotations

import json
import random
import time
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calltopics.config import RetryPolicy
from calltopics.sources.stages import read_stage, stage_exists, store_counted

# Stored requests are sorted by one of this many slots of their hash, so that a
# batch reads only its own part of them.
_SLOTS = 1 << 16

ATTEMPT_SCHEMA = "array<struct<attempt: int, seed: int, http_status: int, body: string, received_at_us: bigint>>"


class ModelClient(Protocol):
    """What a model client offers: send one chat request, refresh credentials."""

    def send(self, request: dict) -> tuple[int | None, str | None]: ...

    def refresh(self) -> None: ...


class FunctionClient:
    """Wraps a plain function ``request -> (status, body)`` as a client."""

    def __init__(self, fn: Callable[[dict], tuple[int | None, str | None]]):
        self.fn = fn

    def send(self, request: dict) -> tuple[int | None, str | None]:
        return self.fn(request)

    def refresh(self) -> None:
        return None


def strip_fences(body: str) -> str:
    return body.replace("```json", "").replace("```", "")


def _no_constant(name: str) -> None:
    """NaN and Infinity are not JSON, though Python reads them."""
    raise ValueError(name)


def reply_is_usable(body: str | None, required_keys: Sequence[str] = ()) -> bool:
    """Same test the JVM applies when the stage is read, plus required content keys."""
    if body is None:
        return False
    try:
        env = json.loads(strip_fences(body), parse_constant=_no_constant)
        content = env["choices"][0]["message"]["content"]
        parsed = json.loads(content, parse_constant=_no_constant)
    except (ValueError, KeyError, IndexError, TypeError):
        return False
    if not isinstance(env, dict) or not isinstance(parsed, dict):
        return False
    return all(k in parsed for k in required_keys)


def backoff_seconds(policy: RetryPolicy, attempt: int, rng: random.Random) -> float:
    wait = min(policy.backoff_base_s * policy.backoff_factor ** (attempt - 1), policy.backoff_cap_s)
    return wait + rng.uniform(0, wait * policy.jitter)


def request_with_retries(
    client: ModelClient,
    request: dict,
    policy: RetryPolicy,
    required_keys: Sequence[str] = (),
    sleep: Callable[[float], None] = time.sleep,
    clock: Callable[[], float] = time.time,
    rng: random.Random | None = None,
) -> list[dict]:
    """Sends one request until a usable reply or the attempt limit; returns every attempt."""
    rng = rng or random.Random()
    seed = policy.first_seed
    log = []
    for attempt in range(1, policy.max_attempts + 1):
        try:
            status, body = client.send({**request, "seed": seed})
        except Exception:  # a dropped connection or timeout is retried like a failed reply
            status, body = None, None
        log.append(
            {"attempt": attempt, "seed": seed, "http_status": status, "body": body, "received_at_us": int(clock() * 1e6)}
        )
        if reply_is_usable(body, required_keys):
            break
        if attempt == policy.max_attempts:
            break
        if status == 429:
            sleep(backoff_seconds(policy, attempt, rng))
        elif status == 401:
            client.refresh()
        elif status == 200:
            seed += 1
        else:
            seed += policy.new_seed_after_error and status is not None
            sleep(policy.other_wait_s)
    return log


def run_requests(
    requests: DataFrame,
    key_cols: Sequence[str],
    client_factory: Callable[[], ModelClient],
    policy: RetryPolicy,
    parallelism: int = 8,
    required_keys: Sequence[str] = (),
    sleep: Callable[[float], None] = time.sleep,
    per_partition: int = 1,
    context_col: str | None = None,
    replies_at: str | None = None,
    batch_size: int = 100_000,
) -> DataFrame:
    """Sends the ``request_json`` of every row; returns key columns and the attempts.

    At most ``parallelism * per_partition`` requests are in flight: each of
    the ``parallelism`` partitions sends ``per_partition`` at a time, one
    client per sending thread. Output columns: the key columns, ``attempts``
    (array of attempt structs with status, body and arrival time),
    ``last_body`` / ``last_status`` and ``usable``. ``context_col``, if given, names a JSON
    text column whose parsed value reaches the client as the request's
    ``_context`` entry (for per-row routing or credentials); keys starting
    with an underscore are never sent to an endpoint.

    ``replies_at`` names a folder that keeps the replies of all runs, in batches
    of about ``batch_size`` requests. A request is sent only if its keys and text
    have no usable reply there, so a stopped run goes on with the batch it was in
    and a run over more data sends only what is new.
    """
    if replies_at is not None:

        def send(part: DataFrame) -> DataFrame:
            return run_requests(
                part, [*key_cols, "_request"], client_factory, policy, parallelism, required_keys, sleep, per_partition,
                context_col,
            )

        return _kept_replies(requests, key_cols, send, replies_at, batch_size)
    from calltopics.shipping import ship_by_value, ship_package

    ship_package()
    ship_by_value(getattr(client_factory, "__module__", "") or "")
    keys = list(key_cols)
    extra = [context_col] if context_col else []
    narrow = requests.select(*keys, "request_json", *extra).repartition(parallelism, *keys)
    key_fields = [narrow.schema[k] for k in keys]
    out_schema = T.StructType(
        [*key_fields, T.StructField("attempt_log", T.StringType()), T.StructField("usable", T.BooleanType())]
    )

    def send_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import threading
        from concurrent.futures import ThreadPoolExecutor

        local = threading.local()

        def send(item: tuple[str, str | None]) -> tuple[str, bool]:
            req_text, context = item
            if not hasattr(local, "client"):
                local.client = client_factory()
            request = json.loads(req_text)
            if context is not None:
                request["_context"] = json.loads(context)
            log = request_with_retries(local.client, request, policy, required_keys, sleep=sleep)
            return json.dumps(log, ensure_ascii=False), reply_is_usable(log[-1]["body"], required_keys)

        with ThreadPoolExecutor(max_workers=max(1, per_partition)) as pool:
            for pdf in batches:
                contexts = pdf[context_col] if context_col else [None] * len(pdf)
                results = list(pool.map(send, zip(pdf["request_json"], contexts)))
                out = pdf[keys].copy()
                out["attempt_log"] = [r[0] for r in results]
                out["usable"] = [r[1] for r in results]
                yield out

    sent = narrow.mapInPandas(send_partition, out_schema)
    attempts = F.from_json("attempt_log", ATTEMPT_SCHEMA)
    return sent.select(*keys, attempts.alias("attempts"), "usable").select(
        *keys,
        "attempts",
        F.element_at("attempts", -1)["body"].alias("last_body"),
        F.element_at("attempts", -1)["http_status"].alias("last_status"),
        "usable",
    )


def _kept_replies(
    requests: DataFrame,
    key_cols: Sequence[str],
    send: Callable[[DataFrame], DataFrame],
    path: str,
    batch_size: int,
) -> DataFrame:
    """The replies to ``requests`` kept under ``path``, after sending those that lack a usable one."""
    spark = requests.sparkSession
    identity = F.to_json(F.struct(*key_cols, "request_json"), {"ignoreNullFields": "false"})
    asked = requests.withColumn("_request", F.sha2(identity, 256))
    waiting = asked
    if stage_exists(spark, path):
        waiting = asked.join(read_stage(spark, path).where("usable").select("_request"), "_request", "left_anti")
    waiting = waiting.withColumn("_slot", F.pmod(F.xxhash64("_request"), F.lit(_SLOTS)))
    waiting, n = store_counted(waiting.repartitionByRange("_slot").sortWithinPartitions("_slot"), f"{path}_waiting")
    batches = min(_SLOTS, -(-n // batch_size)) or int(not stage_exists(spark, path))
    for i in range(batches):
        low, high = i * _SLOTS // batches, (i + 1) * _SLOTS // batches
        part = waiting.where((F.col("_slot") >= low) & (F.col("_slot") < high))
        send(part).write.mode("append").parquet(path)
    reply = F.struct(*key_cols, "attempts", "last_body", "last_status", "usable")
    newest = F.struct("usable", F.element_at("attempts", -1)["received_at_us"])
    kept = read_stage(spark, path).join(asked.select("_request"), "_request", "left_semi")
    return kept.groupBy("_request").agg(F.max_by(reply, newest).alias("r")).select("r.*")


def attempts_as_log(sent: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """The attempts of ``run_requests`` as a reply log, one row per attempt."""
    return sent.select(*key_cols, F.explode("attempts").alias("a")).select(
        *key_cols,
        F.col("a.attempt").alias("attempt"),
        F.col("a.seed").alias("seed"),
        F.col("a.http_status").alias("http_status"),
        F.col("a.body").alias("body"),
        F.timestamp_micros(F.col("a.received_at_us")).alias("received_at"),
    )


def chat_request(system: "F.Column", user: "F.Column", model: str, temperature: float, max_tokens: int, seed: int):
    """JSON text of a two-message chat request, built in the JVM."""
    messages = F.array(
        F.struct(F.lit("system").alias("role"), system.alias("content")),
        F.struct(F.lit("user").alias("role"), user.alias("content")),
    )
    return F.to_json(
        F.struct(
            F.lit(model).alias("model"),
            messages.alias("messages"),
            F.lit(float(temperature)).alias("temperature"),
            F.lit(int(seed)).alias("seed"),
            F.lit(int(max_tokens)).alias("max_tokens"),
        ),
        {"ignoreNullFields": "false"},
    )
