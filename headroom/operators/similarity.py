"""An exact edit-distance join that compares only strings that share a signature (blocking key)."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    left,
    levenshtein,
    lit,
    overlay,
    right,
    sequence,
    substr,
    xxhash64,
)

MAX_EDIT_DISTANCE = 2

# The number of deletion signatures is quadratic in the length, so longer strings omit whole segments instead.
_MAX_SHORT_TEXT_LENGTH = 40
_NUM_SEGMENTS = 8


def find_fuzzy_matches(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return all ``text``, ``candidate`` pairs from two single-column tables within a Levenshtein ``distance`` of 2.

    Matching strings become equal after deleting at most two characters from each, and they differ in
    at most two segments of the candidate. Either property reduces the search to an equi-join.
    """
    texts = texts.toDF("text")
    candidates = candidates.toDF("text")
    length = F.length("text")
    probes = _deletion_signatures(
        texts.filter(length <= _MAX_SHORT_TEXT_LENGTH + MAX_EDIT_DISTANCE)
    ).union(
        _segment_signatures(
            texts.filter(length > _MAX_SHORT_TEXT_LENGTH - MAX_EDIT_DISTANCE),
            slack=MAX_EDIT_DISTANCE,
        )
    )
    index = _deletion_signatures(
        candidates.filter(length <= _MAX_SHORT_TEXT_LENGTH)
    ).union(
        _segment_signatures(candidates.filter(length > _MAX_SHORT_TEXT_LENGTH), slack=0)
    )
    # Prevent a broadcast join, since Catalyst's size estimates ignore the number of signatures per string.
    pairs = probes.join(index.toDF("candidate", "signature").hint("merge"), "signature")
    distance = levenshtein("text", "candidate", MAX_EDIT_DISTANCE)
    return (
        pairs.filter(distance >= 0)
        .select("text", "candidate")
        .distinct()
        .withColumn("distance", distance)
    )


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Hash each variant of a string with up to two characters deleted; a position past the end deletes nothing."""
    past_end = F.length("text") + 1
    variant = overlay(overlay("text", lit(""), "first", 1), lit(""), "second", 1)
    return (
        texts.withColumn("first", explode(sequence(lit(1), past_end)))
        .withColumn("second", explode(sequence("first", past_end)))
        .select("text", xxhash64(variant).alias("signature"))
    )


def _segment_signatures(texts: DataFrame, slack: int) -> DataFrame:
    """Hash the prefix, middle and suffix that remain after omitting each pair of segments from a string.

    Also tries the segment boundaries of candidates up to ``slack`` characters longer or shorter, with
    the middle shifted by up to the same amount.
    """
    offsets = sequence(lit(-slack), lit(slack))
    omitted_pairs = lit(
        [list(pair) for pair in itertools.combinations(range(_NUM_SEGMENTS), 2)]
    )

    def segment_start(segment: Column) -> Column:
        return floor(col("length") * segment / _NUM_SEGMENTS).cast("int")

    first = col("left_out")[0]
    second = col("left_out")[1]
    prefix = left("text", segment_start(first))
    middle = substr(
        "text",
        segment_start(first + 1) + col("shift") + 1,
        segment_start(second) - segment_start(first + 1),
    )
    suffix = right("text", col("length") - segment_start(second + 1))
    return (
        texts.withColumn("growth", explode(offsets))
        .withColumn("length", F.length("text") + col("growth"))
        .withColumn("shift", explode(offsets))
        .withColumn("left_out", explode(omitted_pairs))
        .select(
            "text",
            xxhash64("length", "left_out", prefix, middle, suffix).alias("signature"),
        )
    )
