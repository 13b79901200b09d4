"""Fuzzy-match strings within an edit distance of one, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    when,
    xxhash64,
)

from tallygrid.operators.joins import lookup_join

# Signature tags that match a full string to a single-deletion variant from the other side.
_WHOLE_TARGET, _WHOLE_PROBE = -1, -2


def match_within_one_edit(probes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return (`probe`, `target`, `edit_count`) for all pairs with Levenshtein distance at most one.

    The inputs hold distinct strings in the columns `probe` and `target`, respectively. Two strings
    are one edit apart exactly when deleting a character from one gives the other, or when deleting
    the same position from both makes them equal. The join key is a hash of those variants, so only
    matching strings are paired, no matter how many others share a prefix with them.
    """
    # The cost per string is quadratic in its length, so filter by length first to drop outliers
    # such as a pasted paragraph.
    lengths_df = targets_df.selectExpr(
        "explode(sequence(len(target) - 1, len(target) + 1)) AS length"
    )
    probes_df = lookup_join(
        probes_df.withColumn("length", length("probe")), lengths_df, ["length"], "semi"
    )
    probes_df = probes_df.select("probe", xxhash64("probe").alias("probe_id"))
    targets_df = targets_df.select("target", xxhash64("target").alias("target_id"))
    probe_signatures = _build_deletion_signatures(
        probes_df, "probe", [_WHOLE_TARGET, _WHOLE_PROBE], _WHOLE_TARGET
    )
    target_signatures = _build_deletion_signatures(
        targets_df, "target", [_WHOLE_TARGET], _WHOLE_PROBE
    )
    candidates_df = (
        probe_signatures.join(target_signatures, "signature")
        .drop("signature")
        .distinct()
    )

    pairs_df = lookup_join(
        lookup_join(candidates_df, probes_df, ["probe_id"]), targets_df, ["target_id"]
    )
    # The distance is -1 above the threshold, so this also filters out hash collisions.
    edit_count = levenshtein("probe", "target", 1).alias("edit_count")
    return pairs_df.select("probe", "target", edit_count).where("edit_count >= 0")


def _build_deletion_signatures(
    df: DataFrame, text_col: str, full_text_tags: list[int], deletion_tag: int
) -> DataFrame:
    """Return each string's ID with one hash per tag of the full string and each deletion variant."""
    text = col(text_col)
    position = col("position")
    is_full_text = position == 0
    variant = when(is_full_text, text).otherwise(overlay(text, lit(""), position, 1))
    tags = when(is_full_text, lit(full_text_tags)).otherwise(
        array(position, lit(deletion_tag))
    )
    # Spark's size estimate ignores the explode, so the merge hint is needed to prevent a broadcast.
    return (
        df.withColumn("position", explode(sequence(lit(0), length(text))))
        .select(
            f"{text_col}_id", xxhash64(variant).alias("variant"), tags.alias("tags")
        )
        .withColumn("tag", explode("tags"))
        .select(f"{text_col}_id", xxhash64("variant", "tag").alias("signature"))
        .hint("merge")
    )
