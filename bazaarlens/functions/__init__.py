"""Column expressions shared by the jobs: elapsed time, months, money, rounding."""

from .money import cents, money_sum, to_money
from .time import day_floor, elapsed_days, elapsed_micros, month_offset, month_start, weekday_monday0

__all__ = [
    "cents",
    "money_sum",
    "to_money",
    "day_floor",
    "elapsed_days",
    "elapsed_micros",
    "month_offset",
    "month_start",
    "weekday_monday0",
]
