"""One request after another on plain dictionaries: the rules that the request
jobs must keep, without Spark's help but for parsing."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from zoneinfo import ZoneInfo

from slotwise.policy import DEFAULT_POLICY as POLICY


def title(text: str) -> str:
    return re.sub(r"[^\W_]+", lambda m: m[0][0].upper() + m[0][1:].lower(), text)


def digits(text: str | None) -> str:
    return re.sub("[^0-9]", "", text or "")


class Shop:
    """The state of all sites; ``apply`` changes it by one typed request."""

    def __init__(self, customers, bookings, closures, time_blocks, services, admin_grants, broadcast_results):
        self.people = {c["customer_id"]: dict(c) for c in customers}
        self.bookings = {b["booking_id"]: dict(b) for b in bookings}
        self.closures, self.blocks = {c["closure_id"]: c for c in closures}, {b["block_id"]: b for b in time_blocks}
        self.prices = {s["service"]: s["price"] for s in services}
        self.grants = {(g["site_id"], digits(g["phone"])) for g in admin_grants}
        self.sent = {r["request_id"] for r in broadcast_results if r["ok"]}
        self.tokens, self.phones = {}, {}
        for c in sorted(customers, key=lambda c: c["customer_id"], reverse=True):
            self.tokens[c["site_id"], c["access_token"]] = c["customer_id"]
            self.phones[c["site_id"], c["phone"]] = c["customer_id"]
        self.admins = {(c["site_id"], c["access_token"]) for c in customers if c["is_admin"]}
        self.taken = Counter((b["site_id"], b["booking_date"], b["slot_min"]) for b in bookings if b["status"] == "confirmed")
        self.rows = Counter()  # new rows by request

    def refused(self, site, day, minute) -> str | None:
        if any(c["site_id"] == site and c["start_date"] <= day <= c["end_date"] for c in self.closures.values()):
            return "closure"
        if any(b["site_id"] == site and b["block_date"] == day and b["start_min"] <= minute < b["end_min"] for b in self.blocks.values()):
            return "blocked"

    def bad_time(self, minute, field, r) -> bool:
        return minute is None or field in r["bad_fields"] or not 540 <= minute < 1200 or minute % 60 not in (0, 30)

    def book(self, r, customer: bool) -> str:
        day, minute, site = r["booking_date"], r["booking_time_min"], r["site_id"]
        missing = day is None or (minute is None and "p_booking_time" not in r["bad_fields"])
        if customer and missing:
            return "missing_field"
        if customer and day < r["requested_at"].astimezone(ZoneInfo(POLICY.zone)).date():
            return "past_date"
        if r["service"] not in self.prices:
            return "bad_service"
        if missing:
            return "missing_field"
        if day.isoweekday() in (1, 7):
            return "closed_weekday"
        if self.bad_time(minute, "p_booking_time", r):
            return "bad_time"
        if found := self.refused(site, day, minute):
            return found
        if self.taken[site, day, minute] >= 2:
            return "slot_full"
        return "accepted"

    def add_booking(self, r, customer_id, source) -> None:
        self.taken[r["site_id"], r["booking_date"], r["booking_time_min"]] += 1
        self.rows[r["request_id"]] += 1
        notes = (r["notes"] or "").strip(" ") if source == "salon" else ""
        self.bookings[f"new {r['request_id']}"] = {
            "site_id": r["site_id"], "customer_id": customer_id, "service": r["service"], "price": self.prices[r["service"]], "status": "confirmed",
            "booking_date": r["booking_date"], "slot_min": r["booking_time_min"], "booking_source": source, "notes": notes or None}

    def person(self, r, phone, pin) -> dict:
        """The customer of a phone number, a new one if there is none."""
        found = self.phones.get((r["site_id"], phone)) if phone else None
        if found is None:
            found = f"new {r['request_id']}"
            self.people[found] = {"site_id": r["site_id"], "has_pin": pin, "is_admin": pin and (r["site_id"], phone) in self.grants,
                                  "phone": phone or "MANUAL-", "customer_id": found}
            self.phones[r["site_id"], phone] = found
            self.rows[r["request_id"]] += 1
        self.people[found] |= {"first_name": title(r["first_name"].strip(" ")), "last_name": title(r["last_name"].strip(" "))}
        return self.people[found]

    def apply(self, r) -> str:
        if r["parse_status"] == "malformed":
            return "malformed"
        return getattr(self, r["kind"])(r)

    def staff_booking(self, r) -> str:
        if (r["site_id"], r["access_token"]) not in self.admins:
            return "unauthorized"
        for name in ("first_name", "last_name"):
            if len((r[name] or "").strip(" ")) < 2:
                return f"bad_{name}"
        phone = digits(r["phone"])
        if phone and not 8 <= len(phone) <= 15:
            return "bad_phone"
        outcome = self.book(r, False)
        if outcome == "accepted":
            self.add_booking(r, self.person(r, phone, False)["customer_id"], "salon")
        return outcome

    def customer_booking(self, r) -> str:
        owner = self.tokens.get((r["site_id"], r["access_token"]))
        outcome = self.book(r, True) if owner else "unknown_customer"
        if outcome == "accepted":
            self.add_booking(r, owner, "customer")
        return outcome

    def reschedule(self, r) -> str:
        b, new = self.bookings.get(r["booking_id"]), r["new_time_min"]
        if not b or b["site_id"] != r["site_id"]:
            return "not_found"
        owner = self.people.get(b["customer_id"])
        if not owner or r["access_token"] is None or owner["access_token"] != r["access_token"]:
            return "not_owner"
        if b["status"] != "confirmed":
            return "not_confirmed"
        if new is None and "p_new_time" not in r["bad_fields"]:
            return "missing_field"
        if self.bad_time(new, "p_new_time", r):
            return "bad_time"
        if new == b["slot_min"]:
            return "unchanged"
        if b["booking_date"].isoweekday() in (1, 7):
            return "closed_weekday"
        if found := self.refused(r["site_id"], b["booking_date"], new):
            return found
        if self.taken[r["site_id"], b["booking_date"], new] >= 2:
            return "slot_full"
        self.taken[r["site_id"], b["booking_date"], b["slot_min"]] -= 1
        self.taken[r["site_id"], b["booking_date"], new] += 1
        b["slot_min"] = new
        return "moved"

    def cancel(self, r) -> str:
        if (r["site_id"], r["access_token"]) not in self.admins:
            return "unauthorized"
        b = self.bookings.get(r["booking_id"])
        if not b or b["site_id"] != r["site_id"]:
            return "not_found"
        if b["status"] != "confirmed":
            return "unchanged"
        b["status"] = "cancelled"
        self.taken[r["site_id"], b["booking_date"], b["slot_min"]] -= 1
        return "cancelled"

    def registration(self, r) -> str:
        phone = digits(r["phone"])
        if not 8 <= len(phone) <= 15:
            return "bad_phone"
        for name in ("first_name", "last_name"):
            if len((r[name] or "").strip(" ")) < 2:
                return f"bad_{name}"
        if r["pin_problem"]:
            return r["pin_problem"]
        known = self.phones.get((r["site_id"], phone))
        if known and self.people[known]["has_pin"]:
            return "already_registered"
        self.person(r, phone, True)["has_pin"] = True
        return "claimed" if known else "registered"

    def closure(self, r) -> str:
        if (r["site_id"], r["access_token"]) not in self.admins:
            return "unauthorized"
        end = r["end_date"] or r["start_date"]
        if r["start_date"] is None:
            return "missing_field"
        if end < r["start_date"]:
            return "bad_range"
        self.closures[f"new {r['request_id']}"] = {"site_id": r["site_id"], "start_date": r["start_date"], "end_date": end}
        self.rows[r["request_id"]] += 1
        return "added"

    def time_block(self, r) -> str:
        if (r["site_id"], r["access_token"]) not in self.admins:
            return "unauthorized"
        if None in (r["block_date"], r["start_time_min"], r["end_time_min"]):
            return "missing_field"
        if r["end_time_min"] <= r["start_time_min"]:
            return "bad_range"
        self.blocks[f"new {r['request_id']}"] = {"site_id": r["site_id"], "block_date": r["block_date"], "start_min": r["start_time_min"], "end_min": r["end_time_min"]}
        self.rows[r["request_id"]] += 1
        return "added"

    def removal(self, r) -> str:
        if (r["site_id"], r["access_token"]) not in self.admins:
            return "unauthorized"
        if r["item_id"] is None or r["item_type"] not in ("closure", "block"):
            return "missing_field"
        items = self.closures if r["item_type"] == "closure" else self.blocks
        if items.get(r["item_id"], {}).get("site_id") != r["site_id"]:
            return "not_found"
        del items[r["item_id"]]
        return "removed"

    def broadcast(self, r) -> str:
        token, head, text = ((r[f] or "").strip() for f in ("access_token", "title", "message"))
        units = lambda s: len(s.encode("utf-16-le")) // 2
        if not token or units(head) < 3 or units(text) < 3:
            return "missing_field"
        if units(head) > 60 or units(text) > 180:
            return "too_long"
        if (r["site_id"], token) not in self.admins:
            return "unauthorized"
        return "sent" if r["request_id"] in self.sent else "failed"
