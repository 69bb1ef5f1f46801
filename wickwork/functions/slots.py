"""Encode sets of candle open times as bitmasks.

Bit *i* of a mask represents the time ``origin + i * step``. Grouping candles by origin and aggregating with
bitwise OR gives the exact set of distinct times. This removes duplicates and shrinks a regular series 60x
before the shuffle. Times and steps are integers in the same unit, usually epoch microseconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickwork.functions.numbers import integer_divide
from wickwork.functions.times import interval_to_micros
from wickwork.schemas import BASE_INTERVAL

MASK_SLOTS = 60
BASE_STEP_US = interval_to_micros(BASE_INTERVAL)


def _slot_index(time: Column, step: Column | int) -> Column:
    return F.pmod(integer_divide(time, step), F.lit(MASK_SLOTS))


def _slot_bit(slot: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), slot.cast("int"))


def mask_origin(time: Column, step: Column | int = BASE_STEP_US) -> Column:
    """Return the time of bit 0 in the mask containing ``time``. Any step is lossless; the series' own packs best."""
    return time - _slot_index(time, step) * step


def mask_bit(time: Column, step: Column | int = BASE_STEP_US) -> Column:
    """Return a mask with only the bit for ``time`` set."""
    return _slot_bit(_slot_index(time, step))


def mask_between(first_slot: Column, last_slot: Column) -> Column:
    """Return a mask with an inclusive range of slots set, clipped to the mask's bounds."""
    return _slot_bit(F.least(last_slot + 1, F.lit(MASK_SLOTS))) - _slot_bit(
        F.greatest(first_slot, F.lit(0))
    )


def run_length(mask: Column, slot: Column) -> Column:
    """Return the length of the run of set bits starting at ``slot``, or null if no run starts there."""
    run_starts = mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))
    shifted = F.call_function("shiftright", mask, slot)
    return F.when(
        F.getbit(run_starts, slot) == 1,
        F.bit_count(shifted.bitwiseAND(F.bitwise_not(shifted + 1))),
    )
