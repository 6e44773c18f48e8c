"""Standard geohash cells as native column expressions.

Spark has no geohash function.  A cell of precision ``p`` has ``5p`` bits:
longitude gets ``ceil(5p/2)`` of them and latitude ``floor(5p/2)``.  Each
coordinate is quantized to its cell index (the number of bisection steps it
passes), the bits are interleaved longitude first, and every 5 bits map to
one character of the base-32 alphabet.  Latitude 90 and longitude 180 fall
in the top and right cells.  Everything is integer arithmetic on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash base-32 alphabet (digits and letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _cell_index(value: Column, low: float, high: float, bits: int) -> Column:
    """Index of the value's cell when [low, high] is split into 2**bits cells.

    The quantized guess is corrected against the exact cell bounds so that the
    result equals repeated bisection with ``value >= mid`` going up.
    """
    cells = 1 << bits
    width = (high - low) / cells
    guess = F.floor((value - F.lit(low)) / F.lit(high - low) * F.lit(float(cells)))
    lower = F.lit(low) + guess * F.lit(width)
    upper = F.lit(low) + (guess + 1) * F.lit(width)
    exact = F.when(value < lower, guess - 1).when(value >= upper, guess + 1).otherwise(guess)
    return F.least(F.greatest(exact, F.lit(0)), F.lit(cells - 1)).cast("bigint")


def geohash(lat: Column | str, lon: Column | str, precision: int) -> Column:
    """The geohash of (lat, lon) with ``precision`` characters, 1 to 12."""
    if not 1 <= precision <= 12:
        raise ValueError("geohash precision must be between 1 and 12")
    lat_c = F.col(lat) if isinstance(lat, str) else lat
    lon_c = F.col(lon) if isinstance(lon, str) else lon
    total_bits = 5 * precision
    lon_bits = (total_bits + 1) // 2
    lat_bits = total_bits // 2
    lon_idx = _cell_index(lon_c, -180.0, 180.0, lon_bits)
    lat_idx = _cell_index(lat_c, -90.0, 90.0, lat_bits)

    def cell_text(idx: Column) -> Column:
        # Each character holds 5 consecutive bits of the interleaved code;
        # even bit positions come from longitude, odd ones from latitude.
        chars = []
        for j in range(precision):
            digit = F.lit(0).cast("bigint")
            for k in range(5):
                i = 5 * j + k
                source, width = (idx["x"], lon_bits) if i % 2 == 0 else (idx["y"], lat_bits)
                bit = F.shiftright(source, width - 1 - i // 2).bitwiseAND(F.lit(1))
                digit = digit.bitwiseOR(F.shiftleft(bit, 4 - k))
            chars.append(F.substring(F.lit(GEOHASH_ALPHABET), (digit + 1).cast("int"), 1))
        return F.concat(*chars)

    # Bind both indices once, so the bit expressions refer to them instead of
    # repeating the quantization for every bit.
    indices = F.array(F.struct(lon_idx.alias("x"), lat_idx.alias("y")))
    cell = F.get(F.transform(indices, cell_text), 0)
    return F.when(lat_c.isNotNull() & lon_c.isNotNull(), cell)
