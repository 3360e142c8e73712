"""Typed rows from JSON documents exported by a document store.

Each input row holds one document as JSON text.  Documents that are not a
valid JSON object are set aside with their text.  Timestamps may be either a
``{"$$date": <epoch millis>}`` object or ISO-8601 text; both become instants.
Parsing is ``from_json`` with an explicit schema, so no inference pass runs
over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ATHLETE_SCHEMA = (
    "`_id` string, fullName string, username string, email string, "
    "birthdate struct<`$$date`: bigint>, height double, weight bigint"
)
WORKOUT_SCHEMA = (
    "`_id` string, idUser string, idSport string, start string, `end` string, "
    "calories bigint, distance bigint, averageHeartRate bigint"
)
ISO_INSTANT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+(Z|[+-][0-9]{2}:?[0-9]{2})\z"  # without a zone it is no instant


def is_json_object(doc: str | Column) -> Column:
    """True when the text is one valid JSON object and nothing else."""
    c = F.col(doc) if isinstance(doc, str) else doc
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1  # the parser ignores what follows an object
    return F.json_object_keys(c).isNotNull() & F.coalesce(alone, F.lit(False))


def store_instant(raw: Column) -> Column:
    """An instant from a store timestamp: ``{"$$date": ms}`` object or ISO-8601 text."""
    millis = F.from_json(raw, "struct<`$$date`: bigint>")["$$date"]
    return (
        F.when(raw.startswith("{"), F.timestamp_millis(millis))
        .when(raw.rlike(ISO_INSTANT), raw.try_cast("timestamp"))
    )


def parse_athletes(docs: DataFrame, doc: str = "doc") -> DataFrame:
    """Athlete rows from valid athlete documents; missing fields are null."""
    j = F.from_json(F.col(doc), ATHLETE_SCHEMA)
    return docs.where(is_json_object(doc)).select(j.alias("j")).select(
        F.col("j._id").alias("athlete_id"),
        F.col("j.fullName").alias("full_name"),
        F.col("j.username").alias("username"),
        F.col("j.email").alias("email"),
        F.col("j.birthdate")["$$date"].alias("birthdate_ms"),
        F.col("j.height").alias("height"),
        F.col("j.weight").alias("weight"),
    )


def parse_workouts(docs: DataFrame, doc: str = "doc") -> DataFrame:
    """Workout rows from valid workout documents, both timestamp forms unified."""
    j = F.from_json(F.col(doc), WORKOUT_SCHEMA)
    return docs.where(is_json_object(doc)).select(j.alias("j")).select(
        F.col("j._id").alias("workout_id"),
        F.col("j.idUser").alias("id_user"),
        F.col("j.idSport").alias("id_sport"),
        store_instant(F.col("j.start")).alias("start_at"),
        store_instant(F.col("j.end")).alias("end_at"),
        F.col("j.calories").alias("calories"),
        F.col("j.distance").alias("distance"),
        F.col("j.averageHeartRate").alias("average_heart_rate"),
    )


def invalid_documents(docs: DataFrame, doc: str = "doc") -> DataFrame:
    """The documents that are not valid JSON objects, with their text."""
    return docs.where(~F.coalesce(is_json_object(doc), F.lit(False))).select(F.col(doc).alias("doc"))
