"""Encode geometries as two-dimensional little-endian Well-Known Binary (WKB).

Spark has no expression for the raw bytes of a double, so encoding is vectorized over Arrow batches.
"""

from __future__ import annotations

import math
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, forall, when

from addrforge.functions import geometry

# Geometry type codes from the OGC Simple Features standard.
_TYPE_CODES = {"Point": 1, "LineString": 2, "MultiPoint": 4, "MultiLineString": 5}


def wkb_error_reason(geom: Column) -> Column:
    """Return the reason a geometry cannot be encoded as WKB, or null if it can.

    Out-of-range coordinates are encodable, as are empty geometries other than a Point.
    """

    def is_finite(position: Column) -> Column:
        x = geometry.longitude(position)
        y = geometry.latitude(position)
        return ((F.abs(x) < math.inf) & (F.abs(y) < math.inf)).eqNullSafe(True)

    has_lines = forall(geom["coordinates"], lambda line: line.isNotNull()).eqNullSafe(
        True
    )
    return (
        when(geom.isNull(), "no_geometry")
        .when(~geom["type"].isin(*_TYPE_CODES).eqNullSafe(True), "other_type")
        .when(~has_lines, "no_coordinates")
        .when(~forall(geometry.positions(geom), is_finite), "bad_position")
        .when(
            (geom["type"] == "Point") & geometry.first_position(geom).isNull(),
            "no_position",
        )
    )


def _rows_to_binary(values: np.ndarray) -> pa.Array:
    width = values.itemsize * math.prod(values.shape[1:])
    buffers = [None, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(width), len(values), buffers).cast(
        pa.binary()
    )


def _opened(geom_type: str, *parts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        struct.pack("<BI", 1, _TYPE_CODES[geom_type]), *parts, b""
    )


def _encode_collection(
    geom_type: str, members: pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Encode each group of members as a WKB header, a member count and the members' bytes."""
    groups = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), members)
    return _opened(
        geom_type,
        _rows_to_binary(np.diff(offsets).astype("<u4")),
        pc.binary_join(groups, b""),
    )


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return np.append(0, pc.list_value_length(lists).fill_null(0).to_numpy().cumsum())


def _encode(geom_types: pa.Array, coordinates: pa.Array) -> pa.Array:
    lines = coordinates.flatten()
    positions = lines.flatten()
    values = positions.flatten().to_numpy(zero_copy_only=False)
    starts = _list_offsets(positions)[:-1]
    xy_bytes = _rows_to_binary(
        np.column_stack([values[starts], values[starts + 1]]).astype("<f8")
    )
    points = _opened("Point", xy_bytes)
    line_offsets = _list_offsets(lines)
    row_offsets = _list_offsets(coordinates)
    row_point_offsets = line_offsets[row_offsets]
    linestrings = _encode_collection("LineString", xy_bytes, line_offsets)
    wkb_by_type = {
        "Point": points.take(
            pa.array(row_point_offsets[:-1], mask=np.diff(row_point_offsets) == 0)
        ),
        "LineString": _encode_collection("LineString", xy_bytes, row_point_offsets),
        "MultiPoint": _encode_collection("MultiPoint", points, row_point_offsets),
        "MultiLineString": _encode_collection(
            "MultiLineString", linestrings, row_offsets
        ),
    }
    return pc.choose(
        pc.index_in(geom_types, pa.array(list(wkb_by_type))), *wkb_by_type.values()
    )


def to_wkb(geom: Column) -> Column:
    """Encode a geometry as WKB, or return null if :func:`wkb_error_reason` reports an error.

    A Point uses its first position, while a LineString or MultiPoint uses all positions in order.
    Only a MultiLineString preserves line boundaries. Z coordinates are dropped.
    """
    valid_geom = when(wkb_error_reason(geom).isNull(), geom)

    def encode(geometries: pa.Array) -> pa.Array:
        return _encode(
            *[pc.struct_field(geometries, name) for name in ("type", "coordinates")]
        )

    return arrow_udf(encode, "binary")(valid_geom)
