"""Business rules of a booking site, gathered in one frozen object.

Every operator takes a ``Policy``.  The defaults describe one shop: 22
half-hour slots from 09:00, two seats each, open Tuesday to Saturday in
Europe/Rome.  Every table carries ``site_id``, so many shops share a run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Policy:
    # Local calendar of every site.
    zone: str = "Europe/Rome"
    # Slot grid: 22 starts, 09:00 to 19:30 every 30 minutes.
    first_slot_min: int = 540
    last_slot_min: int = 1170
    slot_step_min: int = 30
    # Opening hours accepted by admission: from 09:00, before 20:00.
    open_from_min: int = 540
    open_until_min: int = 1200
    seats_per_slot: int = 2
    # ISO weekdays on which the shop is closed: Monday and Sunday.
    closed_iso_weekdays: tuple[int, ...] = (1, 7)
    # Booking range of the reports that cover every site and day.
    range_start: dt.date = dt.date(2024, 1, 2)
    range_end: dt.date = dt.date(2025, 7, 31)
    # Instant that replaces every clock read.
    as_of: dt.datetime = dt.datetime(2025, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
    # Contact rules.
    phone_min_digits: int = 8
    phone_max_digits: int = 15
    name_min_len: int = 2
    pin_pattern: str = r"^[0-9]{4,6}\z"
    placeholder_prefix: str = "MANUAL-"
    external_id_prefix: str = "cliente_"
    # Reminder kinds, key prefixes and lead times in minutes.
    reminder_leads: tuple[tuple[str, str, int], ...] = (
        ("reminder_24h", "24h", 24 * 60),
        ("reminder_1h", "1h", 60),
    )
    # Dispatcher rules.
    due_batch_default: int = 50
    due_batch_max: int = 100
    stale_claim_min: int = 10
    max_attempts: int = 5
    error_max_len: int = 1500
    recovery_note: str = "recovered after processing timeout"
    superseded_by_move: str = "superseded by a new time"
    superseded_by_cancel: str = "booking cancelled"
    # Broadcast limits in UTF-16 code units.
    title_min_units: int = 3
    title_max_units: int = 60
    message_min_units: int = 3
    message_max_units: int = 180
    broadcast_segment: str = "Subscribed Users"
    # Message wording; %s placeholders are filled in the order named.
    templates: dict = field(
        default_factory=lambda: {
            # kind: (title, message, message arguments)
            "new_booking": ("New booking", "%s — %s at %s", ("name", "date", "time")),
            "booking_moved": ("Booking moved", "%s moved to %s at %s", ("name", "date", "time")),
            "customer_moved": ("Appointment updated", "Your appointment was moved to %s at %s.", ("date", "time")),
            "booking_cancelled": ("Booking cancelled", "%s cancelled %s at %s", ("name", "date", "time")),
            "customer_cancelled": ("Appointment cancelled", "Your appointment of %s at %s was cancelled.", ("date", "time")),
            "reminder_24h": ("Appointment reminder", "Tomorrow at %s we expect you at site %s.", ("time", "site")),
            "reminder_1h": ("Appointment reminder", "In one hour, at %s on %s, we expect you.", ("time", "date")),
        }
    )

    @property
    def slot_starts(self) -> list[int]:
        return list(range(self.first_slot_min, self.last_slot_min + 1, self.slot_step_min))

    def clamp_limit(self, limit: int | None) -> int:
        value = self.due_batch_default if limit is None else int(limit)
        return max(1, min(self.due_batch_max, value))


DEFAULT_POLICY = Policy()
