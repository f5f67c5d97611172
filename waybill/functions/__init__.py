"""Column expressions: money, names, durations and format rules."""

from waybill.functions.durations import duration_minutes
from waybill.functions.money import line_total, money_sum, order_line_total, raise_percent
from waybill.functions.text import e_mail, field, full_name, trim_spaces

__all__ = [
    "duration_minutes", "line_total", "money_sum", "order_line_total", "raise_percent",
    "e_mail", "field", "full_name", "trim_spaces",
]
