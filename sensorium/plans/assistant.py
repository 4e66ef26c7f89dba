"""What the assistant tells its users: notifications, reminders to drink, travel times, and moments that answer a question."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.functions.media import owner
from sensorium.functions.text import fold_label, fold_labels, is_blank, nfc
from sensorium.functions.time import context_id
from sensorium.operators.answers import decision_columns, screen_alerts, with_doc
from sensorium.operators.fusion import fuse
from sensorium.operators.timeline import last_before, with_previous
from sensorium.plans.contexts import aligned_events
from sensorium.plans.decisions import validated_decisions
from sensorium.plans.topics import decoded_events
from sensorium.schemas import LOCATION, VISION
from sensorium.session import ensure_utc, read_table

DRINKS = ("water bottle", "cup", "mug")
QUESTIONS = ("Where are my keys?", "When does the review start?", "¿Dónde están las llaves?")
#: Fields of a context in which a question's words are looked for.
SEARCHED = ("objects", "scene_description", "transcript", "keywords", "place_label")


def travel_times(spark: SparkSession, folder: str, longest_seconds: int = 10_800) -> DataFrame:
    """How many seconds each user takes from one place to the next, usually (median) and on slow days (nine tenths).

    A trip joins two consecutive labelled location events at different places, at most ``longest_seconds`` apart. Trips are counted by their
    whole seconds first, so the exact quantiles of a user's busiest way need no more than ``longest_seconds`` rows.
    """
    labelled = decoded_events(spark, folder, LOCATION, ("place_label",)).where(F.col("place_label").isNotNull() & ~is_blank(F.col("place_label")))
    one = labelled.groupBy("user_id", "event_time").agg(F.min(F.struct("msg_id", "place_label"))["place_label"].alias("label"))
    stops = one.select("user_id", "event_time", fold_label(F.col("label")).alias("place"))
    steps = with_previous(stops, ["user_id"], ["event_time", "place"])
    seconds = F.unix_seconds("event_time") - F.unix_seconds("previous.event_time")
    way = ("user_id", "from_place", "to_place")
    trips = steps.select("user_id", F.col("previous.place").alias("from_place"), F.col("place").alias("to_place"), seconds.alias("seconds"))
    counts = trips.where((F.col("from_place") != F.col("to_place")) & (F.col("seconds") <= longest_seconds)).groupBy(*way, "seconds").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn("within", F.sum("n").over(Window.partitionBy(*way).orderBy("seconds"))).withColumn("trips", F.sum("n").over(Window.partitionBy(*way)))
    reaches = lambda tenths: F.min(F.when(F.col("within") * 10 >= F.col("trips") * tenths, F.col("seconds")))
    return ranked.groupBy(*way).agg(F.max("trips").alias("trips"), reaches(5).alias("usual_s"), reaches(9).alias("slow_s"))


def _due(moments: Column, start: Column, interval: int) -> Column:
    """Of ascending ``moments`` in epoch seconds, each that comes at least ``interval`` after ``start`` or after the last one taken."""
    nothing = F.struct(start.alias("clock"), F.array().cast("array<bigint>").alias("taken"))

    def step(state: Column, at: Column) -> Column:
        late = at - state["clock"] >= interval
        return F.struct(
            F.when(late, at).otherwise(state["clock"]).alias("clock"),
            F.when(late, F.concat(state["taken"], F.array(at))).otherwise(state["taken"]).alias("taken"),
        )

    return F.aggregate(moments, nothing, step, lambda state: state["taken"])


def hydration_reminders(spark: SparkSession, folder: str, drinks: Sequence[str] = DRINKS, interval_seconds: int = 7_200) -> DataFrame:
    """When to remind a user to drink: the camera has seen them for ``interval_seconds`` since the last drink, reminder or first sight.

    The moments between two drinks form a group of their own. A group holds each second once, however many events fall on it.
    """
    shown = F.arrays_overlap(fold_labels(F.col("objects")), F.array(*map(F.lit, drinks)))
    seen = decoded_events(spark, folder, VISION, ("objects",)).select("user_id", "event_time", F.coalesce(shown, F.lit(False)).alias("drink"))
    moments = seen.groupBy("user_id", "event_time").agg(F.max("drink").alias("drink"))
    dry = last_before(moments.where("not drink"), moments.where("drink"), ["user_id"], "event_time", ["event_time"], name="drunk")
    spans = dry.groupBy("user_id", F.col("drunk.event_time").alias("last_drink")).agg(F.sort_array(F.collect_list(F.unix_seconds("event_time"))).alias("moments"))
    due = _due(F.col("moments"), F.coalesce(F.unix_seconds("last_drink"), F.get("moments", F.lit(0))), interval_seconds)
    return spans.select("user_id", F.explode(due).alias("at"), "last_drink").select("user_id", F.timestamp_seconds("at").alias("reminder_at"), "last_drink")


def words_of(text: str) -> list[str]:
    """Distinct words, runs of letters, marks and decimal digits, whatever their case and accent form."""
    folded = unicodedata.normalize("NFC", text).lower()
    kind = lambda c: unicodedata.category(c)
    return sorted(set("".join(c if kind(c)[0] in "LM" or kind(c) == "Nd" else " " for c in folded).split()))


def question_contexts(spark: SparkSession, folder: str, questions: Sequence[str] = QUESTIONS, k: int = 5) -> DataFrame:
    """For each user and question, the ``k`` contexts whose words fit it best; rare words weigh more, and later contexts win ties.

    A context keeps only words that some question asks for, and only contexts with such words are scored.
    """
    asked = [(q, w) for q in dict.fromkeys(questions) for w in words_of(q)]
    contexts = fuse(aligned_events(spark, folder, SEARCHED))
    text = F.concat_ws(" ", "vision.objects", "vision.scene_description", "audio.transcript", "audio.keywords", "location.place_label")
    words = F.regexp_extract_all(F.lower(nfc(text)), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    wanted = F.array(*(F.lit(w) for w in sorted({w for _, w in asked}))).cast("array<string>")
    found = contexts.select("user_id", "context_id", "bucket_start", F.array_intersect(words, wanted).alias("words"))
    # The empty word stands in every context, so its count is the number of contexts.
    counts = found.select(F.explode(F.concat("words", F.array(F.lit("")))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    contexts_in_all = F.max(F.when(F.col("word") == "", F.col("n"))).over(Window.partitionBy(F.lit(0)))
    weights = counts.select("word", F.ln(contexts_in_all / F.col("n")).alias("weight"))
    terms = spark.createDataFrame(asked, "question string, word string").join(weights, "word")
    hits = found.select("user_id", "context_id", "bucket_start", F.explode("words").alias("word")).join(terms, "word")
    scored = hits.groupBy("user_id", "question", "context_id", "bucket_start").agg(F.round(F.sum("weight"), 6).alias("score")).where("score > 0")
    best = Window.partitionBy("user_id", "question").orderBy(F.desc("score"), F.desc("bucket_start"))
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("user_id", "question", "rank", "context_id", "bucket_start", "score")


def assistant_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded answer that may notify a user, with its ``source``, its subject and its ``error`` (null when valid).

    An answer's subject is a situation, a context or a media file. Answers about unknown situations and contexts are left out.
    """
    ensure_utc(spark)
    responses = read_table(spark, folder, "model_responses")
    acts = F.coalesce(F.col("should_act") & F.col("decision").isin("notify", "notify_urgent"), F.lit(False))
    none = F.lit(None).cast("string")

    def decided(answers: DataFrame, source: str, subject: str) -> DataFrame:
        return answers.select(
            F.lit(source).alias("source"), "response_id", "received_at", "user_id", F.col(subject).cast("string").alias("subject"),
            acts.alias("acts"), (F.col("decision") == "notify_urgent").alias("urgent"), "message", "error",
        )

    def screened(source: str) -> DataFrame:
        alerts = screen_alerts(responses, f"{source}_hazard", extra=("received_at",))
        return alerts.select(
            F.lit(source).alias("source"), "response_id", "received_at", F.coalesce(owner(F.col("media_path")), none).alias("user_id"),
            F.col("media_path").alias("subject"), F.coalesce("alert", F.lit(False)).alias("acts"),
            F.coalesce(F.col("urgency").isin("HIGH", "CRITICAL"), F.lit(False)).alias("urgent"), F.col("recommended_action").alias("message"), "error",
        )

    # Spark takes parsed answers and events for far smaller than they are, and would collect them to broadcast them.
    owners = read_table(spark, folder, "situations").select("situation_id", "user_id").hint("merge")
    on_situations = validated_decisions(responses).join(owners, "situation_id")
    # A context exists where any event was accepted, so no payload is needed to know the contexts.
    known = aligned_events(spark, folder, ()).select("user_id", context_id(F.col("bucket_ts")).alias("context_id"))
    answers = with_doc(read_table(spark, folder, "context_responses"))
    judged = answers.select("response_id", "received_at", "user_id", "context_id", *decision_columns(F.col("error"), F.col("raw"), F.col("doc")))
    on_contexts = judged.join(known.hint("merge"), ["user_id", "context_id"], "left_semi")
    return (
        decided(on_situations, "situation", "situation_id").unionByName(decided(on_contexts, "context", "context_id"))
        .unionByName(screened("image")).unionByName(screened("audio"))
    )


def notifications(answers: DataFrame) -> DataFrame:
    """One row per subject whose first valid answer asks to act; later retries change nothing. An answer without a subject stands alone."""
    alone = F.when(F.col("subject").isNull(), F.col("response_id")).alias("alone")
    first = F.min(F.struct("received_at", "response_id", "acts", "urgent", "message")).alias("first")
    counted = answers.where(F.col("error").isNull()).groupBy("source", "user_id", "subject", alone).agg(first)
    return counted.where("first.acts").select("source", "first.response_id", "user_id", "first.received_at", "first.urgent", "first.message")


def assistant_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Everything to tell the users, from decisions on situations and contexts and from child-safety alerts, without repeats from retried calls."""
    return notifications(assistant_answers(spark, folder))


def run_assistant_notifications(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Judged answers to ``out/answers``, notifications to ``out/notifications`` and invalid answers with their error to ``out/quarantine``; returns the notifications read back."""
    assistant_answers(spark, folder).write.mode("overwrite").parquet(f"{out}/answers")
    answers = spark.read.parquet(f"{out}/answers")
    answers.where(F.col("error").isNotNull()).select("source", "response_id", "user_id", "subject", "received_at", "error").write.mode("overwrite").parquet(f"{out}/quarantine")
    notifications(answers).write.mode("overwrite").parquet(f"{out}/notifications")
    return spark.read.parquet(f"{out}/notifications")
