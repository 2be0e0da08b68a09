"""Series catalog and detector profiles: names, tags and settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmawatch.config import SAMPLING_MODES, TICKS_PER_PANE, DetectorConfig
from sigmawatch.operators.params import gcd_column, pane_tick_column

PROFILE_SETTINGS = ["size_s", "slide_s", "ttl_s", "sample_ratio", "threshold", "sampling"]


def name_parts(catalog: DataFrame) -> DataFrame:
    """env, service, host and metric (parts one to four of the '/'-separated
    name) and extra, the rest after the fourth '/', or NULL."""
    parts = F.split(F.col("series_name"), "/", 5)
    return catalog.select("series_id", *[F.get(parts, i).alias(n) for i, n in
                                         enumerate(["env", "service", "host", "metric", "extra"])])


def tag_rows(catalog: DataFrame) -> DataFrame:
    """One row per series and distinct tag, split at the first ':'."""
    tags = catalog.select("series_id", F.explode(F.array_distinct("tags")).alias("tag"))
    has_colon = F.instr(F.col("tag"), ":") > 0
    return tags.select(
        "series_id", "tag",
        F.when(has_colon, F.substring_index("tag", ":", 1)).otherwise(F.col("tag")).alias("tag_name"),
        F.when(has_colon, F.expr("substr(tag, instr(tag, ':') + 1)")).alias("tag_value"))


def profile_reason() -> Column:
    """First failing parameter rule of a profile row, NULL when valid."""
    return (F.when(~((F.col("slide_s") > 0) & (F.col("slide_s") <= F.col("size_s"))), F.lit("slide"))
            .when(~(F.col("ttl_s") > F.col("slide_s")), F.lit("history"))
            .when(~((F.col("sample_ratio") >= 0) & (F.col("sample_ratio") <= 1)), F.lit("ratio"))
            .when(~F.col("sampling").isin(*SAMPLING_MODES), F.lit("sampling")))


def profile_validation(profiles: DataFrame) -> DataFrame:
    reason = profile_reason()
    return profiles.select("profile_id", reason.isNull().alias("is_valid"), reason.alias("reason"))


def valid_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.where(profile_reason().isNull())


def profile_assignment(catalog: DataFrame, profiles: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Each catalog series with the settings it runs with, or why it cannot;
    ``extra`` names further catalog columns to keep."""
    extra = extra or []
    prof = profiles.select("profile_id", *PROFILE_SETTINGS,
                           profile_reason().isNull().alias("_valid"))
    joined = catalog.select("series_id", "kind", "profile_id", *extra).join(prof, "profile_id", "left")
    status = (F.when(F.col("profile_id").isNull(), F.lit("no_profile"))
              .when(F.col("_valid").isNull(), F.lit("unknown_profile"))
              .when(~F.col("_valid"), F.lit("invalid_profile"))
              .otherwise(F.lit("ok")))
    ok = status == "ok"
    return joined.select("series_id", "kind", "profile_id", *extra, status.alias("status"),
                         *[F.when(ok, F.col(c)).alias(c) for c in PROFILE_SETTINGS])


def detector_parameters(profiles: DataFrame) -> DataFrame:
    """The settings of every valid profile as detector parameter columns in
    microseconds (see ``Params.from_columns``)."""
    prof = valid_profiles(profiles).select(
        "profile_id",
        (F.col("size_s") * 1_000_000).cast("bigint").alias("_p_size"),
        (F.col("slide_s") * 1_000_000).cast("bigint").alias("_p_slide"),
        (F.col("ttl_s") * 1_000_000).cast("bigint").alias("_p_ttl"),
        F.col("sample_ratio").cast("double").alias("_p_ratio"),
        F.col("hash_seed").cast("bigint").alias("_p_seed"),
        F.col("threshold").cast("double").alias("_p_thr"),
        F.col("sampling").alias("_p_mode"))
    prof = prof.withColumn("_p_pane", gcd_column(F.col("_p_size"), F.col("_p_slide")))
    return prof.withColumn("_p_tick", pane_tick_column(F.col("_p_pane"), TICKS_PER_PANE))


def series_settings(catalog: DataFrame, profiles: DataFrame, kind: str = "gauge") -> DataFrame:
    """Per runnable series of ``kind``: the detector parameters of its profile."""
    series = catalog.where(F.col("kind") == kind).select("series_id", "profile_id")
    return series.join(detector_parameters(profiles), "profile_id")


def parameter_rows(profiles: DataFrame) -> Column:
    """The parameters of all valid profiles as one array, to try each of them on
    a row.  Profiles are written by hand, so there are few of them."""
    prof = detector_parameters(profiles)
    return F.array(*[F.struct(*[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in prof.schema])
                     for row in prof.orderBy("profile_id").collect()])


def profile_config(profiles: DataFrame, profile_id: int) -> DetectorConfig:
    """The settings of one profile as a DetectorConfig (a one-row lookup)."""
    row = profiles.where(F.col("profile_id") == profile_id).first()
    if row is None:
        raise ValueError(f"no detector profile {profile_id}")
    return DetectorConfig(size_s=row.size_s, slide_s=row.slide_s, ttl_s=row.ttl_s,
                          lateness_s=row.lateness_s, ratio=row.sample_ratio,
                          threshold=row.threshold, sampling=row.sampling, seed=row.hash_seed)
