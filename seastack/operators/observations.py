"""Point observations: reading, filtering, enriching and pivoting.

Raw observations arrive long: one row per platform, time, level and
variable, with a delivery sequence number `seq`. Rows delivered twice are
identical (same `seq`), so "the lowest-seq row" is well defined and repeated
rows never change a pivoted value. Every "first non-null" rule below is a
`min_by(x, seq)` whose ordering is null where `x` must be skipped: min_by
ignores rows with a null ordering and has a partial (map-side) form, so the
pivots aggregate before they shuffle.

Grouping keys always include `time`, so a platform holding a large share of
the rows still spreads over many groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seastack.functions.times import epoch_seconds_to_instant, iso_text
from seastack.tables import stored

# The variables a profile or track table carries, in output order.
VARIABLES = ["TEMP", "PSAL", "DOX1", "CPHL"]

PLATFORM_SEPARATOR = "___"

PROFILES_DATASET = "ins_glo_phybgc_nrt_profiles"
TRACKS_DATASET = "ins_glo_phybgc_nrt_tracks"

DOI_PREFIX = "https://doi.org/"

# The 14 output columns of an observation subset, in file order; the
# vertical axis is `depth` or `elevation`.
OUTPUT_COLUMNS = [
    "variable",
    "platform_id",
    "platform_type",
    "time",
    "longitude",
    "latitude",
    "{vertical}",
    "pressure",
    "is_depth_from_producer",
    "value",
    "value_qc",
    "institution",
    "doi",
    "product_doi",
]


def platform_id(entity_id: Column) -> Column:
    """The platform code: the entity id before '___' (the whole id without one)."""
    return F.substring_index(entity_id, PLATFORM_SEPARATOR, 1)


def doi_link(doi: str) -> str:
    """A DOI as a link, unless it is empty or already one."""
    if not doi or "https://" in doi:
        return doi
    return DOI_PREFIX + doi


def scan(observations: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """Raw rows with `time` as a UTC instant, optionally only some variables."""
    df = observations
    if variables:
        df = df.where(F.col("variable").isin(list(variables)))
    return df.withColumn("time", epoch_seconds_to_instant(F.col("time")))


def enrich(observations: DataFrame, platforms: DataFrame) -> DataFrame:
    """Left join of platform metadata on the full entity id.

    `platforms` holds one row per entity; the join neither adds nor loses an
    observation. The planner broadcasts it when it is small and shuffles
    both sides otherwise, so no size is assumed here.
    """
    meta = platforms.select(
        "entity_id", "institution", "doi", "institution_edmo_code"
    )
    return observations.join(meta, "entity_id", "left")


def normalise(
    observations: DataFrame,
    platforms: DataFrame,
    product_doi: str = "10.99999/ins-nrt",
    vertical_axis: str = "depth",
    with_instant: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The 14-column output of an observation subset.

    `observations` carries raw epoch-second times. `vertical_axis` 'depth'
    reports -elevation as depth, 'elevation' keeps elevation. `with_instant`
    adds the time as a timestamp in `__instant`, for ordering; `keep` names
    input columns to carry along.
    """
    instant = epoch_seconds_to_instant(F.col("time"))
    vertical = (
        (-F.col("elevation")).alias("depth")
        if vertical_axis == "depth"
        else F.col("elevation").alias("elevation")
    )
    enriched = enrich(observations, platforms)
    return enriched.select(
        "variable",
        platform_id(F.col("entity_id")).alias("platform_id"),
        F.col("entity_type").alias("platform_type"),
        iso_text(instant).alias("time"),
        "longitude",
        "latitude",
        vertical,
        "pressure",
        F.when(F.col("is_approx_elevation"), F.lit(0)).otherwise(F.lit(1)).alias(
            "is_depth_from_producer"
        ),
        "value",
        "value_qc",
        "institution",
        "doi",
        F.lit(doi_link(product_doi)).cast("string").alias("product_doi"),
        *([instant.alias("__instant")] if with_instant else []),
        *keep,
    )


def in_box(
    observations: DataFrame,
    *,
    dataset_id: str | None = None,
    min_lon: float | None = None,
    max_lon: float | None = None,
    min_lat: float | None = None,
    max_lat: float | None = None,
    min_depth: float | None = None,
    max_depth: float | None = None,
    start_seconds: float | None = None,
    end_seconds: float | None = None,
    variables: list[str] | None = None,
) -> DataFrame:
    """Rows inside closed bounds; a null value fails any bound on it.

    All conditions are plain comparisons on stored columns, so they reach
    the Parquet scan as pushed filters (depth is rewritten on elevation).
    """
    conds: list[Column] = []
    if dataset_id is not None:
        conds.append(F.col("dataset_id") == dataset_id)
    for name, lo, hi in (
        ("longitude", min_lon, max_lon),
        ("latitude", min_lat, max_lat),
        ("time", start_seconds, end_seconds),
    ):
        if lo is not None:
            conds.append(F.col(name) >= F.lit(float(lo)))
        if hi is not None:
            conds.append(F.col(name) <= F.lit(float(hi)))
    if min_depth is not None:
        conds.append(F.col("elevation") <= F.lit(-float(min_depth)))
    if max_depth is not None:
        conds.append(F.col("elevation") >= F.lit(-float(max_depth)))
    if variables:
        conds.append(F.col("variable").isin(list(variables)))
    df = observations
    for c in conds:
        df = df.where(c)
    return df


def first_by_seq(value: Column, condition: Column | None = None) -> Column:
    """The value of the lowest-seq row where `value` is not null (and `condition`)."""
    keep = value.isNotNull() if condition is None else (value.isNotNull() & condition)
    return F.min_by(value, F.when(keep, F.col("seq")))


def profile_rows(observations: DataFrame) -> DataFrame:
    """Profile rows with a known elevation: platform_id, UTC time and depth."""
    return (
        observations.where(
            (F.col("dataset_id") == PROFILES_DATASET) & F.col("elevation").isNotNull()
        )
        .withColumn("platform_id", platform_id(F.col("entity_id")))
        .withColumn("time", epoch_seconds_to_instant(F.col("time")))
        .withColumn("depth", -F.col("elevation"))
    )


def depth_levels(profiles: DataFrame) -> DataFrame:
    """Zero-based rank of each distinct depth within a platform and time.

    `level_by_depth` counts from the shallowest, `level_by_elevation` from
    the deepest. The windows partition on (platform_id, time), so one busy
    platform does not land in one task.
    """
    distinct = profiles.select("platform_id", "time", "depth").distinct()
    w = Window.partitionBy("platform_id", "time")
    return distinct.select(
        "platform_id",
        "time",
        "depth",
        (F.row_number().over(w.orderBy(F.col("depth").asc())) - 1).cast("int").alias(
            "level_by_depth"
        ),
        (F.row_number().over(w.orderBy(F.col("depth").desc())) - 1).cast("int").alias(
            "level_by_elevation"
        ),
    )


def pivot_tracks(observations: DataFrame) -> DataFrame:
    """One row per platform and time of the track dataset, a column per variable."""
    tracks = (
        observations.where(F.col("dataset_id") == TRACKS_DATASET)
        .withColumn("platform_id", platform_id(F.col("entity_id")))
        .withColumn("time", epoch_seconds_to_instant(F.col("time")))
    )
    aggs = [
        first_by_seq(F.col("latitude")).alias("latitude"),
        first_by_seq(F.col("longitude")).alias("longitude"),
    ] + [
        first_by_seq(F.col("value"), F.col("variable") == v).alias(v) for v in VARIABLES
    ]
    return tracks.groupBy("platform_id", "time").agg(*aggs)


def profile_cells(profiles: DataFrame) -> DataFrame:
    """One row per (platform_id, time, depth) with values and QC per variable."""
    aggs = [
        first_by_seq(F.col("latitude")).alias("latitude"),
        first_by_seq(F.col("longitude")).alias("longitude"),
        first_by_seq(F.col("pressure")).alias("pressure"),
        F.min_by(F.col("is_approx_elevation"), F.col("seq")).alias("__approx"),
    ]
    for v in VARIABLES:
        aggs.append(first_by_seq(F.col("value"), F.col("variable") == v).alias(v))
        aggs.append(first_by_seq(F.col("value_qc"), F.col("variable") == v).alias(v + "_QC"))
    return profiles.groupBy("platform_id", "time", "depth").agg(*aggs)


def dense_profiles(profiles: DataFrame) -> DataFrame:
    """Each platform's full time x depth-level rectangle.

    Levels rank the distinct depths of each (platform, time). The rectangle
    is every time of the platform by levels 0..its deepest level; cells with
    no observation are padding with nulls. Padding needs only the number of
    levels of each (platform, time), so it is made from three columns and
    appended; the rows with values are never joined.
    """
    levels = (
        profiles.select("platform_id", "time", "depth")
        .distinct()
        .groupBy("platform_id", "time")
        .agg(F.count(F.lit(1)).cast("int").alias("__levels"))
    )
    deepest = levels.groupBy("platform_id").agg((F.max("__levels") - 1).alias("__max_level"))
    # A profile without a time keeps its levels, but none of its values.
    padding = (
        levels.join(deepest, "platform_id")
        .withColumn("__first", F.when(F.col("time").isNull(), 0).otherwise(F.col("__levels")))
        .where(F.col("__first") <= F.col("__max_level"))
        .select("platform_id", "time", F.explode(F.sequence("__first", "__max_level")).alias("depth_level"))
    )
    w = Window.partitionBy("platform_id", "time").orderBy("depth")
    known = profiles.where(F.col("platform_id").isNotNull() & F.col("time").isNotNull())
    levelled = profile_cells(known).withColumn("depth_level", (F.row_number().over(w) - 1).cast("int"))
    value_cols = []
    for v in VARIABLES:
        value_cols += [v, v + "_QC"]
    out = levelled.unionByName(padding, allowMissingColumns=True)
    return out.select(
        "platform_id",
        "time",
        "depth_level",
        F.when(~F.col("__approx"), F.col("depth")).alias("depth"),
        "latitude",
        "longitude",
        "pressure",
        *value_cols,
    )


def platform_summary(
    profiles: DataFrame, platforms: DataFrame, product_doi: str = "10.99999/ins-nrt"
) -> DataFrame:
    """Coverage, extents, last position and metadata per platform.

    The extents of all platforms are written to the shared scratch folder: two steps read them, and
    Spark then knows their size, so it shuffles the observations only if the platforms are too many
    to send to every task.
    """
    measures = ["time", "latitude", "longitude", "depth"]
    bounds = [(f, c, f"{c}_{f.__name__}") for c in measures for f in (F.min, F.max)]
    entities = profiles.groupBy("platform_id", "entity_id").agg(*[f(c).alias(name) for f, c, name in bounds])
    meta = platforms.select("entity_id", F.struct("institution", "institution_edmo_code").alias("__about"), "doi")
    extents = stored(
        entities.join(meta, "entity_id", "left").groupBy("platform_id").agg(
            *[f(name).alias(name) for f, _, name in bounds],
            F.min_by("__about", F.when(F.col("__about").isNotNull(), F.col("entity_id"))).alias("__meta"),
            F.array_sort(F.collect_set("doi")).alias("__dois"),
        ),
        "platform-extents",
    )
    # Rows at each platform's latest time only; extents has one row per
    # platform, and the join keeps the narrow slice of rows that matter.
    latest = profiles.join(
        extents.select("platform_id", F.col("time_max").alias("time")),
        ["platform_id", "time"],
    ).where(F.col("value").isNotNull())
    last = latest.groupBy("platform_id").agg(
        F.min_by(
            F.struct("latitude", "longitude"), F.struct("depth", "seq")
        ).alias("__last")
    )
    link = doi_link(product_doi)
    return (
        extents.join(last, "platform_id", "left")
        .select(
            "platform_id",
            "time_min",
            "time_max",
            "latitude_min",
            "latitude_max",
            "longitude_min",
            "longitude_max",
            "depth_min",
            "depth_max",
            F.col("__last.latitude").alias("last_latitude"),
            F.col("__last.longitude").alias("last_longitude"),
            F.col("__meta.institution").alias("institution"),
            F.col("__meta.institution_edmo_code").alias("edmo_code"),
            F.array_join(F.concat("__dois", F.array(F.lit(link))), " ").alias("doi"),
        )
    )


def resolve_platforms(requests: DataFrame, platforms: DataFrame) -> DataFrame:
    """(request_id, requested_id, entity_id) for every platform id that matches.

    An id with '___' matches that entity exactly; a bare id matches every
    entity of that platform. Both are equi-joins on a precomputed key.
    """
    asked = (
        requests.where(F.col("platform_ids").isNotNull())
        .select("request_id", F.explode("platform_ids").alias("requested_id"))
        .where(F.col("requested_id").isNotNull())
        .distinct()
    )
    ents = platforms.select(
        "entity_id", platform_id(F.col("entity_id")).alias("__bare")
    )
    full = asked.where(F.col("requested_id").contains(PLATFORM_SEPARATOR)).join(
        ents.select("entity_id"), F.col("requested_id") == F.col("entity_id")
    )
    bare = asked.where(~F.col("requested_id").contains(PLATFORM_SEPARATOR)).join(
        ents, F.col("requested_id") == F.col("__bare")
    )
    return full.select("request_id", "requested_id", "entity_id").unionByName(
        bare.select("request_id", "requested_id", "entity_id")
    )
