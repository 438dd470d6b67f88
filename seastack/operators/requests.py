"""Many cut-out requests against the gridded cubes in one pass.

A request table can hold thousands of requests over the same cubes. Rather
than cutting them one by one, every step here works on all of them at once:

1. requests are cleaned (method names, longitude wrap, time text, depth);
2. their bounds are checked against each dataset's extent (one aggregate of
   the cube, joined on dataset_id);
3. bounds are snapped to each dataset's axis values with an as-of lookup:
   the bounds are unioned into the sorted axis table as marker rows and a
   window per (dataset, axis) finds the neighbouring axis values, so no
   request is ever paired with every axis value;
4. the cube's distinct positions meet the snapped boxes on bands of latitude
   and longitude, and cells then join the requests of their own position, so
   no key grows with the length of the archive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seastack.functions.longitudes import longitude_lower, longitude_upper
from seastack.functions.times import parse_request_time
from seastack.operators.grid import MEASURES, STANDARD_NAMES
from seastack.tables import stored

METHODS = ["inside", "strict-inside", "outside", "nearest"]

# Width in degrees of the bands used to pair cells with boxes.
BAND_DEGREES = 10.0

GRID_AXES = ["longitude", "latitude", "depth", "time"]


def clean_requests(requests: DataFrame) -> DataFrame:
    """Requests with typed, normalised bounds.

    method: lower-cased and trimmed, 'inside' when null; `method_ok` flags
    unknown ones. Longitudes: a span of 360 or more is no restriction,
    otherwise both ends are mapped into [-180, 180) and `lon_wrap` marks a
    range that crosses 180; its upper end then counts on beyond 180. Times are
    parsed from text; depth stays a positive depth.
    """
    method = F.coalesce(F.lower(F.trim(F.col("coordinates_selection_method"))), F.lit("inside"))
    lo, hi = F.col("minimum_longitude"), F.col("maximum_longitude")
    full = lo.isNotNull() & hi.isNotNull() & ((hi - lo) >= 360)
    lon_lo = F.when(~full, longitude_lower(lo))
    east = F.when(~full, longitude_lower(hi))
    wrap = F.coalesce(lon_lo > east, F.lit(False))
    lon_hi = F.when(wrap, east + 360).otherwise(east)
    start, end = (parse_request_time(F.col(c)) for c in ("start_datetime", "end_datetime"))
    unreadable = (F.col("start_datetime").isNotNull() & start.isNull()) | (F.col("end_datetime").isNotNull() & end.isNull())
    return requests.select(
        "request_id",
        "dataset_id",
        "variables",
        method.alias("method"),
        method.isin(METHODS).alias("method_ok"),
        F.coalesce(F.lower(F.trim(F.col("vertical_axis"))), F.lit("depth")).alias("vertical_axis"),
        lon_lo.alias("lon_lo"),
        lon_hi.alias("lon_hi"),
        wrap.alias("lon_wrap"),
        F.col("minimum_latitude").alias("lat_lo"),
        F.col("maximum_latitude").alias("lat_hi"),
        F.col("minimum_depth").alias("depth_lo"),
        F.col("maximum_depth").alias("depth_hi"),
        (F.unix_micros(start) / F.lit(1e6)).alias("time_lo"),
        (F.unix_micros(end) / F.lit(1e6)).alias("time_hi"),
        unreadable.alias("unreadable_time"),
    )


def axis_table(grid: DataFrame) -> DataFrame:
    """(dataset_id, axis, v): the distinct values of each axis, depth positive,
    time in epoch seconds. Axis-sized, not cell-sized."""
    values = {
        "longitude": F.col("longitude").cast("double"),
        "latitude": F.col("latitude").cast("double"),
        "depth": -F.col("elevation").cast("double"),
        "time": F.unix_micros("time") / F.lit(1e6),
    }
    # one narrow aggregate per axis reads a single column and keeps few rows
    tables = [grid.select("dataset_id", F.lit(axis).alias("axis"), v.alias("v")).distinct() for axis, v in values.items()]
    return reduce(DataFrame.union, tables)


def extents(axes: DataFrame) -> DataFrame:
    """(dataset_id, axis, mn, mx) from the axis table."""
    return axes.groupBy("dataset_id", "axis").agg(F.min("v").alias("mn"), F.max("v").alias("mx"))


def _status(lo: Column, hi: Column, mn: Column, mx: Column) -> Column:
    lo = F.coalesce(lo, mn)
    hi = F.coalesce(hi, mx)
    return (
        F.when(lo > hi, F.lit("invalid"))
        .when((hi < mn) | (lo > mx), F.lit("disjoint"))
        .when((mn <= lo) & (hi <= mx), F.lit("contained"))
        .otherwise(F.lit("partial"))
    )


def bound_status(requests: DataFrame, ext: DataFrame) -> DataFrame:
    """(request_id, dataset_id, axis, status) for longitude, latitude and depth.

    Latitude and depth: invalid, disjoint, contained or partial. Longitude
    is never invalid: a span of 360 or more is contained in a global extent
    and partial otherwise; a range crossing 180 is tested in two pieces.
    """
    raw = requests.select(
        "request_id",
        "dataset_id",
        F.col("minimum_longitude").alias("__rlo"),
        F.col("maximum_longitude").alias("__rhi"),
        longitude_lower(F.col("minimum_longitude")).alias("__llo"),
        longitude_upper(F.col("maximum_longitude")).alias("__lhi"),
        "minimum_latitude",
        "maximum_latitude",
        "minimum_depth",
        "maximum_depth",
    )
    wide = ext.groupBy("dataset_id").pivot("axis", GRID_AXES).agg(
        F.first("mn").alias("mn"), F.first("mx").alias("mx")
    )
    j = raw.join(wide, "dataset_id")
    mn, mx = F.col("longitude_mn"), F.col("longitude_mx")
    is_global = (mn <= -180) | (mx >= 180)
    span = F.col("__rhi") - F.col("__rlo")
    lo = F.coalesce(F.col("__llo"), mn)
    hi = F.coalesce(F.col("__lhi"), mx)
    a = _status(lo, F.lit(180.0), mn, mx)
    b = _status(F.lit(-180.0), hi, mn, mx)
    lon = (
        F.when(span >= 360, F.when(is_global, F.lit("contained")).otherwise(F.lit("partial")))
        .when(is_global, F.lit("contained"))
        .when(
            hi < lo,
            F.when((a == "contained") & (b == "contained"), F.lit("contained"))
            .when((a == "disjoint") & (b == "disjoint"), F.lit("disjoint"))
            .otherwise(F.lit("partial")),
        )
        .otherwise(_status(lo, hi, mn, mx))
    )
    lat = _status(F.col("minimum_latitude"), F.col("maximum_latitude"), F.col("latitude_mn"), F.col("latitude_mx"))
    dep = _status(F.col("minimum_depth"), F.col("maximum_depth"), F.col("depth_mn"), F.col("depth_mx"))
    stacked = F.explode(
        F.array(
            F.struct(F.lit("longitude").alias("axis"), lon.alias("status")),
            F.struct(F.lit("latitude").alias("axis"), lat.alias("status")),
            F.struct(F.lit("depth").alias("axis"), dep.alias("status")),
        )
    )
    return j.select("request_id", "dataset_id", stacked.alias("s")).select(
        "request_id", "dataset_id", "s.axis", "s.status"
    )


def validation(status: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, axis, status, level): disjoint and invalid are errors;
    partial is an error under strict-inside and a warning otherwise."""
    methods = clean_requests(requests).select("request_id", "method")
    j = status.join(methods, "request_id")
    level = (
        F.when(F.col("status").isin("invalid", "disjoint"), F.lit("error"))
        .when(F.col("status") == "partial",
              F.when(F.col("method") == "strict-inside", F.lit("error")).otherwise(F.lit("warning")))
    )
    return j.select("request_id", "axis", "status", level.alias("level"))


# -- snapping ---------------------------------------------------------------

def snap_bounds(bounds: DataFrame, axes: DataFrame) -> DataFrame:
    """Snap (request_id, dataset_id, axis, lo, hi, method) to axis values.

    Returns (request_id, dataset_id, axis, lo, hi, empty) in the axis frame:
    inside keeps the bounds, outside widens them to the enclosing values (a
    bound beyond the axis stays), nearest moves each to its closest value (a
    tie going to the larger); equal bounds pick the one nearest value; an
    empty selection falls back to the value nearest the lower bound (the
    upper one when there is no lower), except under strict-inside. `one_end`
    marks bounds that are half of a range, which never fall back.
    """
    markers = bounds.select(
        "request_id", "dataset_id", "axis",
        F.explode(F.array(
            F.struct(F.lit("lo").alias("which"), F.col("lo").alias("x")),
            F.struct(F.lit("hi").alias("which"), F.col("hi").alias("x")),
        )).alias("m"),
    ).select("request_id", "dataset_id", "axis", "m.which", "m.x").where(F.col("x").isNotNull())
    values = axes.select(
        F.lit(None).cast("long").alias("request_id"), "dataset_id", "axis",
        F.lit(None).cast("string").alias("which"), F.col("v").alias("x"),
    )
    rows = markers.unionByName(values).withColumn(
        "__is_value", F.col("which").isNull().cast("int")
    ).withColumn("__v", F.when(F.col("which").isNull(), F.col("x")))
    part = Window.partitionBy("dataset_id", "axis")
    # Values equal to a bound sort before it either way.
    # Both look back, which a window does in one pass; looking ahead is quadratic.
    prev_w = part.orderBy(F.col("x"), F.col("__is_value").desc()).rowsBetween(Window.unboundedPreceding, 0)
    next_w = part.orderBy(F.col("x").desc(), F.col("__is_value").desc()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.select(
        "request_id", "dataset_id", "axis", "which", "x",
        F.last("__v", ignorenulls=True).over(prev_w).alias("prev"),
        F.last("__v", ignorenulls=True).over(next_w).alias("next"),
    ).where(F.col("which").isNotNull())
    near = F.when(F.col("prev").isNull(), F.col("next")).when(F.col("next").isNull(), F.col("prev")).when(
        (F.col("x") - F.col("prev")) < (F.col("next") - F.col("x")), F.col("prev")
    ).otherwise(F.col("next"))
    per = found.groupBy("request_id", "dataset_id", "axis").agg(
        *[
            F.first(F.when(F.col("which") == w, F.col(c)), ignorenulls=True).alias(f"{w}_{c}")
            for w in ("lo", "hi")
            for c in ("prev", "next")
        ],
        F.first(F.when(F.col("which") == "lo", near), ignorenulls=True).alias("lo_near"),
        F.first(F.when(F.col("which") == "hi", near), ignorenulls=True).alias("hi_near"),
    )
    ext = extents(axes)
    j = bounds.join(per, ["request_id", "dataset_id", "axis"], "left").join(ext, ["dataset_id", "axis"])
    lo, hi, method = F.col("lo"), F.col("hi"), F.col("method")
    point = lo.isNotNull() & hi.isNotNull() & (lo == hi)
    s_lo = (
        F.when(point, F.col("lo_near"))
        .when(method == "outside", F.coalesce(F.col("lo_prev"), lo))
        .when(method == "nearest", F.col("lo_near"))
        .otherwise(lo)
    )
    s_hi = (
        F.when(point, F.col("lo_near"))
        .when(method == "outside", F.coalesce(F.col("hi_next"), hi))
        .when(method == "nearest", F.col("hi_near"))
        .otherwise(hi)
    )
    # First value at or above the lower end, compared with the upper end.
    first_in = F.when(lo.isNull() | point, F.coalesce(F.col("lo_near"), F.col("mn"))).when(
        method == "outside", F.coalesce(F.col("lo_prev"), F.col("lo_next"))
    ).when(method == "nearest", F.col("lo_near")).otherwise(F.col("lo_next"))
    nonempty = first_in.isNotNull() & (s_hi.isNull() | (first_in <= s_hi)) & (
        s_lo.isNull() | (first_in >= s_lo)
    )
    anchor = F.when(lo.isNotNull(), F.col("lo_near")).otherwise(F.col("hi_near"))
    nonempty = nonempty | F.col("one_end")
    fallback = ~nonempty & (method != "strict-inside")
    return j.select(
        "request_id", "dataset_id", "axis",
        F.when(fallback, anchor).otherwise(s_lo).alias("lo"),
        F.when(fallback, anchor).otherwise(s_hi).alias("hi"),
        (~nonempty & (method == "strict-inside")).alias("empty"),
    )


def _bands(lo: Column, hi: Column, lowest: float, highest: float) -> Column:
    lo = F.coalesce(lo, F.lit(lowest))
    hi = F.coalesce(hi, F.lit(highest))
    return F.sequence(
        F.floor(lo / F.lit(BAND_DEGREES)).cast("int"), F.floor(hi / F.lit(BAND_DEGREES)).cast("int")
    )


def inside_longitudes(lon: Column) -> Column:
    """Whether a longitude lies in a box; a box that wraps sees it from its own lower end."""
    seen = F.when(F.col("lon_wrap") & (lon < F.col("lon_lo")), lon + 360).otherwise(lon)
    return F.coalesce(seen >= F.col("lon_lo"), F.lit(True)) & F.coalesce(seen <= F.col("lon_hi"), F.lit(True))


def cut(grid: DataFrame, boxes: DataFrame) -> DataFrame:
    """Cells of `grid` inside each box, one row per (request, cell).

    `boxes` has request_id, dataset_id and lo/hi per axis (None is open);
    longitude boxes may wrap (`lon_wrap`). Boxes meet the distinct positions of
    their bands; cells then join by position and are checked for depth and time.
    """
    lon_bands = F.when(
        F.col("lon_wrap"),
        F.concat(_bands(F.col("lon_lo"), F.lit(180.0), -180, 180), _bands(F.lit(-180.0), F.least(F.col("lon_hi") - 360, F.lit(180.0)), -180, 180)),
    ).otherwise(_bands(F.col("lon_lo"), F.col("lon_hi"), -180, 180))
    keyed_boxes = boxes.select(
        "*",
        F.explode(_bands(F.col("lat_lo"), F.col("lat_hi"), -90, 90)).alias("__lat_band"),
    ).select("*", F.explode(F.array_distinct(lon_bands)).alias("__lon_band"))
    places = grid.select("dataset_id", "latitude", "longitude").distinct().select(
        "*",
        F.floor(F.col("latitude") / F.lit(BAND_DEGREES)).cast("int").alias("__lat_band"),
        F.floor(F.col("longitude") / F.lit(BAND_DEGREES)).cast("int").alias("__lon_band"),
    )

    def within(v, lo, hi):
        return (F.col(lo).isNull() | (v >= F.col(lo))) & (F.col(hi).isNull() | (v <= F.col(hi)))

    held = (
        places.join(keyed_boxes, ["dataset_id", "__lat_band", "__lon_band"])
        .where(inside_longitudes(F.col("longitude").cast("double")) & within(F.col("latitude").cast("double"), "lat_lo", "lat_hi"))
        .drop("__lat_band", "__lon_band")
    )
    depth, time = -F.col("elevation").cast("double"), F.unix_micros("time") / F.lit(1e6)
    return grid.join(held, ["dataset_id", "latitude", "longitude"]).where(
        within(depth, "depth_lo", "depth_hi") & within(time, "time_lo", "time_hi")
    )


def variable_mask(variables: Column, name: str) -> Column:
    """Whether a request asks for `name`, by short or standard name (any case);
    a request without variables asks for all."""
    wanted = F.transform(F.coalesce(variables, F.array().cast("array<string>")), lambda v: F.lower(v))
    std = STANDARD_NAMES.get(name, name)
    return (F.size(wanted) == 0) | F.array_contains(wanted, name.lower()) | F.array_contains(wanted, std.lower())


def known_variable(name: Column) -> Column:
    """Whether a requested name is the short or standard name of a cube's variable, in any case."""
    return F.lower(name).isin([n.lower() for m in MEASURES for n in (m, STANDARD_NAMES[m])])


def time_errors(requests: DataFrame, ext: DataFrame) -> DataFrame:
    """(request_id, __why) of requests whose period can't be read, or can't be selected."""
    spans = ext.where(F.col("axis") == "time").select("dataset_id", "mn", "mx")
    status = _status(F.col("time_lo"), F.col("time_hi"), F.col("mn"), F.col("mx"))
    why = (
        F.when(F.col("unreadable_time"), F.lit("time unreadable"))
        .when(status.isin("invalid", "disjoint") | ((status == "partial") & (F.col("method") == "strict-inside")), F.concat(F.lit("time "), status))
    )
    return requests.join(spans, "dataset_id").select("request_id", why.alias("__why")).where("__why is not null")


def request_boxes(axes: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The box of axis values that each valid request selects, from the axis table alone.

    Returns (boxes, report): boxes have the lowest and highest value per axis
    (null is open); report has one row per request with its status: 'ok', or
    the reason it is not cut.
    """
    axes = stored(axes, "axes")
    ext = stored(extents(axes), "extents")
    clean = stored(clean_requests(requests), "requests")
    known = clean.join(ext.select("dataset_id").distinct(), "dataset_id", "left_semi")
    checks = validation(bound_status(requests.join(known.select("request_id"), "request_id", "left_semi"), ext), requests)
    unknown = F.filter("variables", lambda v: ~known_variable(v))
    variables = known.where(F.size(unknown) > 0).select("request_id", F.concat(F.lit("unknown variables "), F.array_join(unknown, ", ")).alias("__why"))
    bounds_off = checks.where(F.col("level") == "error").select("request_id", F.concat_ws(" ", "axis", "status").alias("__why"))
    errors = stored(
        bounds_off.union(time_errors(known, ext)).union(variables).groupBy("request_id").agg(
            F.concat_ws("; ", F.sort_array(F.collect_list("__why"))).alias("__why")
        ),
        "request-errors",
    )
    usable = known.where(F.col("method_ok")).join(errors, "request_id", "left_anti")
    stacked = F.explode(
        F.array(
            F.struct(F.lit("longitude").alias("axis"), F.col("lon_lo").alias("lo"), F.col("lon_hi").alias("hi")),
            F.struct(F.lit("latitude").alias("axis"), F.col("lat_lo").alias("lo"), F.col("lat_hi").alias("hi")),
            F.struct(F.lit("depth").alias("axis"), F.col("depth_lo").alias("lo"), F.col("depth_hi").alias("hi")),
            F.struct(F.lit("time").alias("axis"), F.col("time_lo").alias("lo"), F.col("time_hi").alias("hi")),
        )
    )
    bounds = usable.select("request_id", "dataset_id", "method", stacked.alias("b")).select(
        "request_id", "dataset_id", "method", "b.axis", "b.lo", "b.hi"
    ).where(F.col("lo").isNotNull() | F.col("hi").isNotNull())
    # The lower end of a wrapped range is snapped on the stored longitudes, the upper one on
    # those that run on beyond 180.
    wrap = usable.select("request_id", "lon_wrap")
    halves = F.col("lon_wrap") & (F.col("axis") == "longitude")
    pieces = F.when(
        halves,
        F.array(
            F.struct(F.lit("longitude").alias("axis"), F.col("lo").alias("lo"), F.lit(None).cast("double").alias("hi")),
            F.struct(F.lit("beyond").alias("axis"), F.lit(None).cast("double").alias("lo"), F.col("hi").alias("hi")),
        ),
    ).otherwise(F.array(F.struct("axis", "lo", "hi")))
    beyond = axes.where(F.col("axis") == "longitude").select(
        "dataset_id", F.lit("beyond").alias("axis"), F.explode(F.array(F.col("v"), F.col("v") + 360)).alias("v")
    )
    snapped = snap_bounds(
        bounds.join(wrap, "request_id")
        .select("request_id", "dataset_id", "method", halves.alias("one_end"), F.explode(pieces).alias("b"))
        .select("request_id", "dataset_id", "method", "one_end", "b.*"),
        axes.union(beyond),
    )
    wide = snapped.groupBy("request_id", "dataset_id").pivot("axis", [*GRID_AXES, "beyond"]).agg(
        F.first("lo").alias("lo"), F.first("hi").alias("hi"), F.first("empty").alias("empty")
    )
    boxes = usable.select(
        "request_id", "dataset_id", "variables", "vertical_axis", "lon_wrap",
    ).join(wide, ["request_id", "dataset_id"], "left")
    empty = F.lit(False)
    for a in GRID_AXES:
        empty = empty | F.coalesce(F.col(f"{a}_empty"), F.lit(False))
    boxes = boxes.select(
        "request_id", "dataset_id", "variables", "vertical_axis", "lon_wrap",
        F.col("longitude_lo").alias("lon_lo"),
        # the next value may be the lower end again, one turn on: the range is then open to it
        F.when(~F.col("lon_wrap"), F.col("longitude_hi"))
        .otherwise(F.least(F.col("beyond_hi"), F.col("longitude_lo") + 359.999999)).alias("lon_hi"),
        F.col("latitude_lo").alias("lat_lo"), F.col("latitude_hi").alias("lat_hi"),
        "depth_lo", "depth_hi", "time_lo", "time_hi",
        empty.alias("empty"),
    )
    boxes = stored(boxes, "boxes")
    report = clean.select("request_id", "dataset_id", "method", "method_ok").join(
        ext.select("dataset_id").distinct().withColumn("__known", F.lit(True)), "dataset_id", "left"
    ).join(errors, "request_id", "left").join(
        boxes.select("request_id", F.col("empty").alias("__empty")), "request_id", "left"
    ).select(
        "request_id",
        "dataset_id",
        F.when(F.col("__known").isNull(), F.lit("dataset not in the cubes"))
        .when(~F.col("method_ok"), F.concat(F.lit("unknown method "), F.col("method")))
        .when(F.col("__why").isNotNull(), F.col("__why"))
        .when(F.col("__empty"), F.lit("nothing strictly inside"))
        .otherwise(F.lit("ok"))
        .alias("status"),
    )
    return boxes.where(~F.col("empty")), report


def count_cells(axes: DataFrame, boxes: DataFrame) -> DataFrame:
    """(request_id, dataset_id, cells): the product of the axis values inside each box."""
    v, inside = F.col("v"), inside_longitudes(F.col("v"))
    for axis, name in {"latitude": "lat", "depth": "depth", "time": "time"}.items():
        low, high = F.col(f"{name}_lo"), F.col(f"{name}_hi")
        held = F.coalesce(v >= low, F.lit(True)) & F.coalesce(v <= high, F.lit(True))
        inside = F.when(F.col("axis") == axis, held).otherwise(inside)
    per_axis = boxes.join(axes, "dataset_id").groupBy("request_id", "dataset_id", "axis").agg(F.count_if(inside).alias("n"))
    return per_axis.groupBy("request_id", "dataset_id").agg(F.product("n").cast("long").alias("cells"))


def subset_many(grid: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply every request to the cubes of `grid` in one pass.

    Returns (rows, report): rows are (request_id, dataset_id, time, depth or
    elevation, latitude, longitude, measures), with measures a request did
    not ask for left null and longitudes of a range crossing 180 relabelled to
    run on continuously; report is that of `request_boxes`.
    """
    live, report = request_boxes(axis_table(grid), requests)
    cells = cut(grid, live)
    measures = [m for m in MEASURES if m in grid.columns]
    rows = cells.select(
        "request_id",
        "dataset_id",
        "time",
        F.when(F.col("vertical_axis") == "elevation", F.col("elevation").cast("double"))
        .otherwise(-F.col("elevation").cast("double")).alias("vertical"),
        "vertical_axis",
        "latitude",
        F.when(F.col("lon_wrap") & (F.col("longitude") < F.col("lon_lo")), F.col("longitude") + 360)
        .otherwise(F.col("longitude")).alias("longitude"),
        *[F.when(variable_mask(F.col("variables"), m), F.col(m)).alias(m) for m in measures],
    )
    return rows, report
