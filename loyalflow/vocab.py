"""Fixed vocabularies of the loyalty domain: band edges, labels, channels and stage names.

These values define the meaning of the reports (a band edge moved by one changes every
breakdown), so they are stated once here and passed as defaults everywhere else.
"""

from __future__ import annotations

# Age bands: left-closed edges and their labels, in display order.
AGE_EDGES = (18, 25, 35, 45, 55, 65, 75, 100)
AGE_LABELS = ("18-24", "25-34", "35-44", "45-54", "55-64", "65-74", "75+")

# Income bands: left-closed edges and their labels, in display order.
INCOME_EDGES = (0, 40_000, 60_000, 80_000, 100_000, 120_000, 200_000)
INCOME_LABELS = ("<40K", "40-60K", "60-80K", "80-100K", "100-120K", "120K+")

# Delivery channels: display name and the raw name used in offer channel lists.
CHANNELS = ("Email", "Mobile", "Web", "Social")
CHANNEL_FLAG = {
    "Email": "channel_email",
    "Mobile": "channel_mobile",
    "Web": "channel_web",
    "Social": "channel_social",
}

# Spend segments, lowest first; the order breaks ties between segments.
SEGMENTS = ("Low Value", "Mid Value", "High Value")
SEGMENT_PROBS = (0.33, 0.66)

# Funnel stages in order.
FUNNEL_STAGES = ("Offer Received", "Offer Viewed", "Offer Completed", "Transaction Made")

# Raw event types and the kind each one maps to.
EVENT_KINDS = {
    "offer received": "received",
    "offer viewed": "viewed",
    "offer completed": "completed",
    "transaction": "transaction",
}

# Age value that marks an unknown age in raw profiles.
PLACEHOLDER_AGE = 118

# Word shown for a dashboard filter that is switched off.
ALL = "All"
