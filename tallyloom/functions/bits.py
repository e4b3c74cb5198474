"""32-bit activity masks with one bit per day and the latest day in the most significant bit.

Masks are stored as ``bigint`` so that the top bit is not interpreted as a sign bit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK_WIDTH = 32
TOP_BIT = MASK_WIDTH - 1
ACTIVITY_WINDOW_DAYS = 30


def bit_value(position: Column) -> Column:
    """Return ``2 ** position`` as an exact integer."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


def build_activity_mask(
    dates: Column | str,
    as_of: Column,
    days: int = ACTIVITY_WINDOW_DAYS,
    top_bit: int = TOP_BIT,
) -> Column:
    """Set bit ``top_bit - age`` for every date that is 0 to ``days - 1`` days old."""
    if not 0 < days <= min(MASK_WIDTH, top_bit + 1):
        raise ValueError(
            f"{days} days do not fit a {MASK_WIDTH}-bit mask below bit {top_bit}"
        )

    def set_day_bit(mask: Column, day: Column) -> Column:
        age = F.datediff(as_of, day)
        return F.when(
            age.between(0, days - 1), mask.bitwiseOR(bit_value(top_bit - age))
        ).otherwise(mask)

    return F.aggregate(dates, F.lit(0).cast("bigint"), set_day_bit)


def filter_mask_by_age(mask: Column, min_age: int, max_age: int) -> Column:
    """Keep only the bits for dates that are ``min_age`` to ``max_age`` days old, inclusive."""
    return mask.bitwiseAND(
        sum(1 << (TOP_BIT - age) for age in range(min_age, max_age + 1))
    )


def advance_mask(
    mask: Column, active_today: Column, days: int = ACTIVITY_WINDOW_DAYS
) -> Column:
    """Shift a mask by one day, clear bits outside the window and record today's activity.

    A null mask is treated as 0.
    """
    shifted = filter_mask_by_age(
        F.shiftright(F.coalesce(mask, F.lit(0)), 1), 1, days - 1
    )
    return shifted.bitwiseOR(F.shiftleft(active_today.cast("bigint"), TOP_BIT))


def truncate_to_mask_width(value: Column) -> Column:
    """Keep the low ``MASK_WIDTH`` bits of ``value``."""
    return value.bitwiseAND((1 << MASK_WIDTH) - 1)


def bit_string(mask: Column) -> Column:
    """Format a mask as a 32-digit binary string."""
    return F.lpad(F.bin(truncate_to_mask_width(mask)), MASK_WIDTH, "0")
