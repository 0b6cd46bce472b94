"""Declared schemas of the stored tables.

Tables are always read with these schemas, never inferred, so a column that
changes type upstream fails loudly instead of silently re-typing a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, B, T = StringType(), LongType(), IntegerType(), BooleanType(), TimestampType()
STRING_MAP = MapType(StringType(), StringType())

ACCOUNTS = _s(("id", S), ("email", S), ("created_at", T), ("updated_at", T))

PROFILES = _s(
    ("id", S), ("user_id", S), ("name", S), ("title", S), ("company", S), ("phone", S),
    ("email", S), ("viber", S), ("whatsapp", S), ("linkedin", S), ("facebook", S),
    ("website", S), ("google_maps", S), ("avatar_url", S), ("bio", S), ("company_logo", S),
    ("company_id", S), ("parent_boss_id", S), ("is_boss", B), ("saves_count", L),
    ("created_at", T), ("working_hours", S), ("hours_enabled", B), ("share_enabled", B),
    ("i18n", S),
)

SCANS = _s(
    ("scan_id", L), ("profile_id", S), ("scanned_at", T), ("received_at", T), ("source", S),
    ("visitor_hash", S), ("user_agent", S), ("accept_language", S), ("saved_lang", S),
)

CARD_TAPS = _s(("tap_id", L), ("profile_id", S), ("tapped_at", T), ("channel", S), ("visitor_hash", S))

LEADS = _s(
    ("id", L), ("profile_id", S), ("created_at", T), ("client_name", S), ("client_phone", S),
    ("client_email", S), ("client_message", S),
)

SUBSCRIPTIONS = _s(
    ("id", S), ("company_id", S), ("boss_user_id", S), ("plan", S), ("seats", I),
    ("price_cents", L), ("status", S), ("current_period_end", T), ("interval", S),
    ("trial_end", T), ("provider_customer_id", S), ("provider_subscription_id", S),
    ("provider_session_id", S), ("created_at", T), ("updated_at", T),
)

COMPANY_ADMINS = _s(("user_id", S), ("company_id", S), ("created_at", T))

BUSINESS_OFFERS = _s(
    ("company_id", S), ("seats", I), ("monthly_price_cents", L), ("trial", B), ("label", S),
    ("created_at", T), ("updated_at", T),
)

_SUBSCRIPTION_DETAILS = _s(("subscription", S), ("metadata", STRING_MAP))
EVENT_OBJECT = _s(
    ("id", S), ("object", S), ("client_reference_id", S), ("customer", S), ("subscription", S),
    ("status", S), ("payment_status", S),
    ("parent", _s(("subscription_details", _SUBSCRIPTION_DETAILS))),
    ("metadata", STRING_MAP), ("current_period_end", L), ("trial_end", L),
)
BILLING_EVENTS = _s(
    ("seq", L), ("event_id", S), ("received_at", T), ("created", L), ("type", S),
    ("livemode", B), ("data", _s(("object", EVENT_OBJECT))),
)

PORTAL_REQUESTS = _s(
    ("seq", L), ("requested_at", T), ("action", S), ("caller_id", S), ("caller_email", S),
    ("target", S), ("company_id", S), ("boss_user_id", S), ("plan", S), ("interval", S),
    ("months", I), ("seats", I), ("price_eur", S), ("trial", B), ("label", S), ("is_boss", B),
    ("email", S), ("name", S), ("session_id", S),
)

ROSTER_ROWS = _s(
    ("batch", S), ("row_no", I), ("company_id", S), ("slug", S), ("name", S), ("title", S),
    ("phone", S), ("email", S), ("viber", S), ("whatsapp", S), ("linkedin", S), ("login_email", S),
)

# A roster file as delivered: every field is text.
ROSTER_CSV = _s(
    ("company_id", S), ("slug", S), ("name", S), ("title", S), ("phone", S), ("email", S),
    ("viber", S), ("whatsapp", S), ("linkedin", S), ("login_email", S),
)

PHRASEBOOK = _s(("lang", S), ("kind", S), ("priority", I), ("source", S), ("target", S))

PAGE_SEGMENTS = _s(("page_id", S), ("position", I), ("kind", S), ("attribute", S), ("ancestors", ArrayType(S)),
                   ("opt_out", B), ("text", S))

ENQUIRIES = _s(("id", L), ("created_at", T), ("name", S), ("email", S), ("phone", S), ("service", S), ("message", S),
               ("last_contact_at", T), ("ordered_at", T))

PROVIDER_EXPORTS = _s(("id", S), ("object", S), ("subscription", S), ("customer", S), ("current_period_end", L),
                      ("trial_end", L), ("metadata", STRING_MAP))

SCHEMAS: dict[str, StructType] = {
    "accounts": ACCOUNTS,
    "profiles": PROFILES,
    "scans": SCANS,
    "card_taps": CARD_TAPS,
    "leads": LEADS,
    "subscriptions": SUBSCRIPTIONS,
    "company_admins": COMPANY_ADMINS,
    "business_offers": BUSINESS_OFFERS,
    "billing_events": BILLING_EVENTS,
    "portal_requests": PORTAL_REQUESTS,
    "roster_rows": ROSTER_ROWS,
    "phrasebook": PHRASEBOOK,
    "page_segments": PAGE_SEGMENTS,
    "enquiries": ENQUIRIES,
    "provider_exports": PROVIDER_EXPORTS,
    "delivery_receipts": _s(("receipt_id", L), ("run_at", T), ("profile_id", S), ("delivered", B)),
}
