"""Parameters of the weekly outlet report.

Every operator takes its business constants from a frozen ``ReportConfig``
instead of reading globals or the clock, so the same code runs for any
``as_of`` date, any set of outlets and any label language.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class PackRule:
    """Turns goods sold by the piece into weight when the name starts with a prefix.

    A matching line gets ``unit``, unit ``price`` and its quantity multiplied
    by ``factor`` (the weight of one piece). The match is case-sensitive and
    untrimmed; the line's revenue is computed before the rule and never changes.
    """

    prefix: str
    unit: str
    price: Decimal
    factor: Decimal


# Goat-cheese packs are counted by the piece; one piece weighs 0.2 kg and is
# priced at 200.00 per kg for the weight ranking.
CHEVRE_PACKS = PackRule(prefix="Шевр", unit="кг", price=Decimal("200.00"), factor=Decimal("0.2"))

# Short weekday names, Monday first, as printed on the weekly chart.
RUSSIAN_WEEKDAYS = ("Пн", "Вт", "Ср", "Чт", "Пт", "Сб", "Вс")


@dataclass(frozen=True)
class MessageLabels:
    """Fixed wording of the weekly message (HTML for the chat's parse mode)."""

    title: str = "<b>НЕДЕЛЬНАЯ СВОДКА</b>"
    revenue: str = "💸 Выручка - <b>{value} руб</b> (откл. от расчет. <b>{deviation}%)</b>"
    receipt: str = "🧾 Средний чек - <b>{value} руб</b> (откл. от средненед. <b>{deviation}%)</b>"
    customers: str = "👤 Количество клиентов - <b>{value}</b>"
    top_revenue: str = "🥇 <b>Топ 5 товаров по выручке</b>"
    top_quantity: str = " 🥇 <b>Топ 5 сыров по количеству</b>"
    currency: str = "руб"
    weight: str = "кг"
    missing: str = "n/a"
    parse_mode: str = "HTML"


@dataclass(frozen=True)
class ReportConfig:
    """Business parameters shared by every weekly operator."""

    as_of: dt.date = dt.date(2025, 2, 24)
    tz: str = "Europe/Chisinau"
    sale_type: str = "balance"
    weight_unit: str = "кг"
    # Units as the catalog spells them: kilogram, piece, pack.
    known_units: tuple[str, ...] = ("кг", "шт", "уп")
    pack_rules: tuple[PackRule, ...] = (CHEVRE_PACKS,)
    window_days: int = 7
    top_k: int = 5
    band: tuple[float, float] = (0.025, 0.975)
    weekday_labels: tuple[str, ...] = RUSSIAN_WEEKDAYS
    outlets: tuple[int, ...] | None = None
    earliest_valid_day: dt.date = dt.date(2000, 1, 1)
    labels: MessageLabels = field(default_factory=MessageLabels)

    def with_as_of(self, as_of: dt.date | str) -> "ReportConfig":
        if isinstance(as_of, str):
            as_of = dt.date.fromisoformat(as_of)
        return ReportConfig(**{**self.__dict__, "as_of": as_of})

    @property
    def week_start(self) -> dt.date:
        """First local day of the current week (as_of included, seven days)."""
        return self.as_of - dt.timedelta(days=self.window_days - 1)

    @property
    def previous_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=2 * self.window_days - 1)

    @property
    def previous_end(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.window_days)


DEFAULT_CONFIG = ReportConfig()
